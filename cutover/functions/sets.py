"""Fingerprints and union cardinalities for sets stored as one row per member."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import splittable_join, tiled_join, union_all
from cutover.session import run_concurrently
from cutover.storage.scratch import materialize

# Sets with more members than this are never expanded once per holder.
LARGE_SET_THRESHOLD = 200

# 2**14 registers give a standard error of 0.8%; small sets are counted exactly.
_SKETCH_BITS = 14


def set_fingerprint(member_col: str) -> Column:
    """Aggregate distinct members into an order-independent fingerprint: size and a 128-bit hash.

    Unlike a collected array, it has a fixed size and supports map-side aggregation, however
    large the set. Among a trillion distinct sets, the probability of any collision is below 1e-14.
    """
    return F.struct(
        F.count(member_col).alias("size"),
        F.bit_xor(F.xxhash64(F.lit(1), member_col)).alias("high"),
        F.bit_xor(F.xxhash64(F.lit(2), member_col)).alias("low"),
    )


def content_digest(rows: DataFrame) -> int:
    """Return a 64-bit checksum of the rows that is independent of their order."""
    hash_inputs = [
        expr for name in rows.columns for expr in (F.isnull(name), F.col(name))
    ]
    return (
        int(
            rows.agg(F.sum(F.xxhash64(*hash_inputs).cast("decimal(28, 0)"))).first()[0]
            or 0
        )
        % 2**64
    )


def hll_sketch(member_col: str) -> Column:
    """Aggregate the non-null members into a mergeable HyperLogLog sketch."""
    # Hash the values first: sketches ignore empty strings, which are valid names here.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(member_col), F.xxhash64(member_col)), _SKETCH_BITS
    )


def count_union_members(
    holdings: DataFrame, members: DataFrame, threshold: int = LARGE_SET_THRESHOLD
) -> DataFrame:
    """Return ``(holder, n)``: the exact number of distinct members across each holder's sets.

    ``holdings`` contains distinct ``(holder, set)`` pairs and ``members`` distinct
    ``(set, member)`` pairs. Joining them is quadratic when a large set has many holders, so only
    sets with at most ``threshold`` members are joined directly.
    """
    holdings, members = holdings.toDF("holder", "set"), members.toDF("set", "member")
    large_sets = materialize(
        members.groupBy("set").count().filter(F.col("count") > threshold)
    )
    small_set_holdings = splittable_join(holdings, large_sets, ["set"], "anti")
    holder_members = (
        splittable_join(small_set_holdings, members, ["set"])
        .select("holder", "member")
        .distinct()
    )
    if large_sets.isEmpty():
        return holder_members.groupBy("holder").agg(F.count("*").alias("n"))
    large_set_dfs = (
        splittable_join(df, large_sets, ["set"], "semi") for df in (holdings, members)
    )
    return sizes_with_large_sets(holder_members, *large_set_dfs)


def sizes_with_large_sets(
    listed: DataFrame, holdings: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``(holder, n)``: the distinct count of each holder's direct and large-set members.

    ``listed`` is ``(holder, member)``, ``holdings`` is ``(holder, set)`` and ``members`` is
    ``(set, member)``; none may contain duplicates. Holders with the same sets form an equivalence
    class (``mix``), as do members of the same sets (``kind``), and only these classes are joined.
    A member in ``listed`` is counted unless the holder's large sets already cover its class.
    """

    def build_equivalence_classes(
        df: DataFrame, id_col: str, class_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return each id's class, and one row per class and set with the class size as ``count``."""
        df = materialize(df)
        classes = materialize(
            df.groupBy(id_col).agg(set_fingerprint("set").alias(class_col))
        )
        representatives = classes.groupBy(class_col).agg(
            F.min(id_col).alias(id_col), F.count("*").alias("count")
        )
        return classes, materialize(
            splittable_join(df, representatives, [id_col]).drop(id_col)
        )

    (holder_classes, holder_class_sets), (member_classes, member_class_sets) = (
        run_concurrently(
            listed.sparkSession,
            lambda: build_equivalence_classes(holdings, "holder", "mix"),
            lambda: build_equivalence_classes(members, "member", "kind"),
        )
    )
    classes_per_set = member_class_sets.groupBy("set").agg(F.count("*").alias("n_rows"))
    class_pairs = tiled_join(
        holder_class_sets.drop("count"), member_class_sets, ["set"], classes_per_set
    )
    covered_classes = materialize(class_pairs.select("mix", "kind", "count").distinct())
    union_sizes = covered_classes.groupBy("mix").agg(F.sum("count").alias("count"))
    with_holder_class = splittable_join(listed, holder_classes, ["holder"], "left")
    with_both_classes = splittable_join(
        with_holder_class, member_classes, ["member"], "left"
    )
    partial_counts = [
        splittable_join(holder_classes, union_sizes, ["mix"]),
        splittable_join(
            with_both_classes, covered_classes, ["mix", "kind"], "anti"
        ).withColumn("count", F.lit(1)),
    ]
    return union_all(partial_counts).groupBy("holder").agg(F.sum("count").alias("n"))
