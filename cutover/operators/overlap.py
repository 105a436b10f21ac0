"""Sources and products that belong together because their links overlap.

Lists are compared and paired up as one row per source. Only where a result spells a list out, or
its sources are ranked, does one product's list pass through a single task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.joins import TILE_ROWS, splittable_join, tiled_join, union_all
from cutover.functions.sets import set_fingerprint, hll_sketch
from cutover.functions.text import join_list_cell
from cutover.plans import catalog as catalogs
from cutover.plans.plan import Plan
from cutover.storage.scratch import materialize

MIN_SIMILARITY = Fraction(3, 4)


def shared_source_pairs(plan: Plan, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Every two sources that feed a common product, with their Jaccard similarity.

    Products with the same sources are paired up once and weighted, and a long list is
    paired up in tiles. Each pair that is produced is a row of the result.
    """
    plan = plan.with_stored_links()
    sets = _distinct_source_sets(plan).filter(F.col("n_sources") > 1)
    members = materialize(_members_with_usage(plan, sets))
    left = members.select("id_product", "n_products", "source", "usage")
    right = members.select("id_product", "source", "usage")
    pairs = tiled_join(
        left.toDF("id_product", "n_products", "source_a", "n_a"),
        right.toDF("id_product", "source_b", "n_b"),
        ["id_product"],
        sets.select("id_product", F.col("n_sources").alias("n_rows")),
        tile_rows,
    )
    return (
        pairs.filter(F.col("source_a") < F.col("source_b"))
        .groupBy("source_a", "source_b", "n_a", "n_b")
        .agg(F.sum("n_products").alias("n_shared"))
        .select("source_a", "source_b", "n_shared", "n_a", "n_b", _jaccard())
    )


def find_same_source_groups(plan: Plan) -> DataFrame:
    """The source sets that two or more products have exactly in common."""
    plan = plan.with_stored_links()
    shared = _distinct_source_sets(plan).filter(F.col("n_products") > 1)
    return (
        splittable_join(plan.links, shared, ["id_product"])
        .groupBy("n_sources", "n_products", F.col("id_product").alias("first_product"))
        .agg(join_list_cell(F.sort_array(F.collect_list("source"))).alias("sources"))
        .select("sources", "n_sources", "n_products", "first_product")
    )


def find_similar_source_sets(
    plan: Plan, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """All pairs of different source sets with a Jaccard similarity of at least ``threshold``.

    Two such sets must share one of their few rarest sources, so only those are joined on
    (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW
    2008). Widely used sources thereby make no candidates, yet no pair is missed.
    """
    plan = plan.with_stored_links()
    top, bottom = threshold.as_integer_ratio()
    rarest_first = Window.partitionBy("id_product").orderBy("usage", "source")
    members = materialize(
        _members_with_usage(
            plan, _apply_size_filter(_distinct_source_sets(plan), threshold)
        ).select(
            "source",
            "id_product",
            "n_sources",
            (F.col("n_sources") - F.row_number().over(rarest_first) + 1).alias(
                "n_left"
            ),
        )
    )

    def suffices(n_shared: Column, n_a: Column, n_b: Column) -> Column:
        return n_shared * (top + bottom) >= (n_a + n_b) * top

    # From their first common source on, two sets share at most what is left of either.
    size, left = F.col("n_sources"), F.col("n_left")
    smaller = members.filter(suffices(left, size, size)).toDF(
        "source", "a", "n_a", "left_a"
    )
    larger = members.filter(left * bottom >= size * top).toDF(
        "source", "b", "n_b", "left_b"
    )
    n_a, n_b = F.col("n_a"), F.col("n_b")
    per_source = larger.groupBy("source").agg(F.count("*").alias("n_rows"))
    candidates = (
        tiled_join(smaller, larger, ["source"], per_source)
        .filter((n_a < n_b) | ((n_a == n_b) & (F.col("a") < F.col("b"))))
        .filter(suffices(F.least("left_a", "left_b"), n_a, n_b))
        .select("a", "b", "n_a", "n_b")
        .distinct()
    )
    links = members.select("source", "id_product")
    return (
        splittable_join(candidates, links.toDF("source", "a"), ["a"])
        .transform(splittable_join, links.toDF("source", "b"), ["b", "source"], "semi")
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.count("*").alias("n_shared"))
        .filter(suffices(F.col("n_shared"), n_a, n_b))
        .select(
            F.least("a", "b").alias("product_a"),
            F.greatest("a", "b").alias("product_b"),
            "n_shared",
            _jaccard(),
        )
    )


def estimate_source_reach(plan: Plan) -> DataFrame:
    """Per source, estimates of the consumers and the other sources of all its products.

    Each product is summed up in two HyperLogLog sketches, which its sources merge; no pair
    of sources is ever formed.
    """
    sketches = (
        union_all([plan.links, catalogs.get_product_consumers(plan.catalog)])
        .groupBy("id_product")
        .agg(
            hll_sketch("consumer").alias("consumers"),
            hll_sketch("source").alias("sources"),
        )
    )
    return (
        splittable_join(plan.links, sketches, ["id_product"])
        .groupBy("source")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("consumers")).alias("n_consumers"),
            (F.hll_sketch_estimate(F.hll_union_agg("sources")) - 1).alias(
                "n_other_sources"
            ),
        )
    )


def _distinct_source_sets(plan: Plan) -> DataFrame:
    """Each distinct set of sources, represented by the smallest product that has it."""
    return materialize(
        plan.links.groupBy("id_product")
        .agg(set_fingerprint("source").alias("sources"))
        .groupBy("sources")
        .agg(F.min("id_product").alias("id_product"), F.count("*").alias("n_products"))
        .select("id_product", F.col("sources.size").alias("n_sources"), "n_products")
    )


def _members_with_usage(plan: Plan, sets: DataFrame) -> DataFrame:
    """The sources of each set, with their ``usage``: the number of products they feed."""
    usage = plan.links.groupBy("source").agg(F.count("*").alias("usage"))
    return splittable_join(
        splittable_join(plan.links, sets, ["id_product"]), usage, ["source"]
    )


def _apply_size_filter(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Leave out sets that no other comes close to in size, so a giant is never sorted.

    Sizes that add up to N take fewer than sqrt(2N) values, which bounds window and broadcast.
    """
    top, bottom = threshold.as_integer_ratio()
    size = F.col("n_sources")
    by_size = Window.orderBy("n_sources")
    has_peer = (
        (F.col("count") > 1)
        | (F.lag(size).over(by_size) * bottom >= size * top)
        | (size * bottom >= F.lead(size).over(by_size) * top)
    )
    sizes = (
        sets.groupBy("n_sources")
        .count()
        .withColumn("has_peer", has_peer)
        .filter("has_peer")
    )
    return sets.join(F.broadcast(sizes), "n_sources", "semi")


def _jaccard() -> Column:
    shared = F.col("n_shared")
    return (shared / (F.col("n_a") + F.col("n_b") - shared)).alias("jaccard")
