"""Split sources and products into groups and batches that can be migrated independently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.affinity import order_by_affinity
from cutover.functions.components import connected_components, relabel
from cutover.functions.joins import splittable_join
from cutover.functions.ordering import add_row_number
from cutover.plans.plan import Plan
from cutover.storage.scratch import materialize
from cutover.vocabulary import PRODUCT, SOURCE

DEFAULT_MOVE_BATCHES = 8


def independent_groups(plan: Plan) -> DataFrame:
    """Return each source and product with its connected group, identified by its minimum product ID.

    Each product is first contracted into one of its sources, so connected components are
    computed over the sources only.
    """
    plan = plan.with_stored_links()
    anchors = materialize(
        plan.links.groupBy("id_product").agg(F.min("source").alias("anchor"))
    )
    components = connected_components(
        _contract_to_source_edges(plan, anchors).distinct()
    )
    linked = _with_anchor(plan, anchors).withColumnRenamed("anchor", "component")
    members = materialize(relabel(linked, "component", components))

    is_product = F.col("type") == PRODUCT
    groups = members.groupBy("component").agg(
        F.min(F.when(is_product, F.col("name"))).alias("group_id"),
        F.count_if(~is_product).alias("n_sources"),
        F.count_if(is_product).alias("n_products"),
    )
    unlinked = plan.owners.filter(F.col("n_links") == 0).select(
        "type_task", "worked_on", "worked_on", F.lit(0), F.lit(1)
    )
    return (
        splittable_join(members, groups, ["component"])
        .drop("component")
        .union(unlinked)
    )


def assign_move_batches(plan: Plan, n_batches: int = DEFAULT_MOVE_BATCHES) -> DataFrame:
    """Partition the largest connected group into batches with few links between them.

    Each product is contracted into its least-used source, the sources are ordered by affinity,
    and that order is split into ``n_batches`` ranges whose sizes differ by at most one. Each
    member gets its ``batch_no``, ``n_links`` and ``n_cut_links`` (links to other batches).
    """
    plan = plan.with_stored_links()
    usage = plan.owners_of_type(SOURCE).select(
        F.col("worked_on").alias("source"), "n_links"
    )
    rarest_source = F.min(F.struct("n_links", "source"))["source"].alias("anchor")
    anchors = splittable_join(plan.links, usage, ["source"]).groupBy("id_product")
    anchors = materialize(anchors.agg(rarest_source, F.count("*").alias("n_links")))
    volumes = (
        usage.union(anchors.select("anchor", "n_links"))
        .groupBy("source")
        .sum("n_links")
    )
    edges = _contract_to_source_edges(plan, anchors).withColumn("weight", F.lit(1))
    source_order = order_by_affinity(volumes.toDF("vertex", "volume"), edges)
    positions = materialize(
        splittable_join(
            _with_anchor(plan, anchors),
            source_order.withColumnRenamed("vertex", "anchor"),
            ["anchor"],
        )
    )
    component_sizes = positions.groupBy("component").count()
    largest_component, size = component_sizes.orderBy(
        F.desc("count"), "component"
    ).first() or ("", 1)
    members = positions.filter(F.col("component") == largest_component)
    batch_no = F.expr(f"CAST((row_no - 1) * {n_batches} DIV {size} + 1 AS INT)").alias(
        "batch_no"
    )
    batches = add_row_number(members, [], ["place", "type", "name"], "row_no")
    return _with_link_counts(
        plan, materialize(batches.select("type", "name", batch_no))
    )


def _contract_to_source_edges(plan: Plan, anchors: DataFrame) -> DataFrame:
    """Contract each product into its ``anchor`` source and return the source-to-source edges."""
    endpoints = ("anchor", "source")
    return (
        splittable_join(plan.links, anchors, ["id_product"])
        .filter(F.col("source") != F.col("anchor"))
        .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
    )


def _with_anchor(plan: Plan, anchors: DataFrame) -> DataFrame:
    """Return every linked vertex with the ``anchor`` source that represents it."""
    products = anchors.select(F.lit(PRODUCT), "id_product", "anchor")
    sources = plan.owners_of_type(SOURCE).select("type_task", "worked_on", "worked_on")
    return products.union(sources).toDF("type", "name", "anchor")


def _with_link_counts(plan: Plan, batches: DataFrame) -> DataFrame:
    endpoint_columns = {SOURCE: "source", PRODUCT: "id_product"}
    links = plan.links
    for vertex_type, column in endpoint_columns.items():
        members = batches.filter(F.col("type") == vertex_type)
        endpoints = members.select(
            F.col("name").alias(column), F.struct("*").alias(f"{column}_end")
        )
        links = splittable_join(links, endpoints, [column])
    source, product = (F.col(f"{column}_end") for column in endpoint_columns.values())
    is_cut = (source.batch_no != product.batch_no).alias("is_cut")
    return (
        links.select(F.inline(F.array(source, product)), is_cut)
        .groupBy(*batches.columns)
        .agg(F.count("*").alias("n_links"), F.count_if("is_cut").alias("n_cut_links"))
    )
