"""Dependency chain analysis of open tasks: execution waves, critical paths and root blockers.

Chains stop at done tasks. There is no depth limit, and traversal terminates even with cycles.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import splittable_join, union_all
from cutover.functions.statuses import open_task_status
from cutover.plans.longest_chains import ChainPropagator, compute_longest_chains
from cutover.plans.plan import OWNER_KEY, TASK_ID_COLUMNS
from cutover.plans.progress import Progress
from cutover.storage.scratch import materialize
from cutover.vocabulary import PRODUCT


def compute_owner_waves(progress: Progress) -> dict[str, DataFrame]:
    """Return owners by type, with their open tasks' waves as the ``ends`` of ``ChainPropagator``."""
    return ChainPropagator(progress.plan).settle(
        progress.open_tasks.withColumn("cost", F.lit(1))
    )


def task_waves(progress: Progress) -> DataFrame:
    """Return each open task's earliest possible ``wave``; null in or downstream of a cycle."""
    tasks = progress.open_tasks
    chains = ChainPropagator(progress.plan).per_task(compute_owner_waves(progress))
    wave = F.col("length").cast("int")
    status = open_task_status(wave.eqNullSafe(1)).alias("status")
    return tasks.join(chains, "id_task").select("id_task", status, wave.alias("wave"))


def find_critical_paths(progress: Progress) -> DataFrame:
    """Return each unfinished product's longest chain of open tasks, breaking ties by smallest id."""
    tasks = progress.open_tasks.withColumn("cost", F.lit(1))
    # Null lengths sort first, so any task downstream of a cycle makes the product's path null.
    longest_first = F.struct(-F.col("length"), "id_task", "length", "chain")
    return (
        compute_longest_chains(progress.plan, tasks, (PRODUCT,), with_ids=True)
        .groupBy(F.col("worked_on").alias("id_product"))
        .agg(F.min(longest_first).alias("last"))
        .select(
            "id_product",
            F.col("last.length").cast("int").alias("n_tasks"),
            F.when(F.col("last.length").isNotNull(), F.col("last.chain")).alias(
                "chain"
            ),
        )
    )


def find_root_blockers(progress: Progress) -> DataFrame:
    """Return each unfinished product's own and upstream open tasks with no open prerequisites.

    The search runs once from each source task that directly blocks a product, and its result
    is reused for all the products it blocks.
    """
    tasks = progress.open_tasks
    typed_tasks = tasks.select(
        *TASK_ID_COLUMNS, F.col("type_task").alias("earlier_type")
    )
    edges = materialize(progress.plan.dependencies_among(typed_tasks))
    source_product_edges = edges.filter(
        (F.col("type_task") == PRODUCT) & (F.col("earlier_type") != PRODUCT)
    )
    product_origins = source_product_edges.select(
        F.col("worked_on").alias("id_product"), F.col("prerequisite").alias("origin")
    )
    upstream = _search_upstream(product_origins.select("origin").distinct(), edges)
    roots = tasks.join(edges.select("id_task").distinct(), "id_task", "anti").select(
        "id_task", *OWNER_KEY, open_task_status(F.lit(True)).alias("status")
    )
    roots = materialize(roots)
    product_roots = roots.filter(F.col("type_task") == PRODUCT).withColumns(
        {"id_product": F.col("worked_on"), "hops": F.lit(0)}
    )
    upstream_roots = splittable_join(
        product_origins, splittable_join(upstream, roots, ["id_task"]), ["origin"]
    )
    return (
        union_all([product_roots, upstream_roots.withColumn("hops", F.col("hops") + 1)])
        .groupBy("id_product", "id_task", "type_task", "status")
        .agg(F.min("hops").alias("hops"))
    )


def _search_upstream(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(origin, id_task, hops)`` for each origin and its upstream tasks, using BFS."""
    edges = edges.select("id_task", "prerequisite")
    frontier = materialize(origins.withColumn("id_task", F.col("origin")))
    visited = frontier.withColumn("hops", F.lit(0))
    for hops in count(1):
        prerequisites = splittable_join(frontier, edges, ["id_task"]).select(
            "origin", "prerequisite"
        )
        frontier = materialize(
            prerequisites.toDF("origin", "id_task")
            .distinct()
            .join(visited, ["origin", "id_task"], "anti")
        )
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier.withColumn("hops", F.lit(hops)))
