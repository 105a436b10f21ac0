"""Connected components by randomised contraction.

In each iteration, every vertex is merged into the vertex with the lowest hash in its neighbourhood
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). This
shrinks any graph by a constant factor, so long chains need a logarithmic number of iterations.
A hub's edges are only aggregated, never collected into a single row.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import splittable_join
from cutover.storage.scratch import materialize, materialize_pass


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(vertex, label)`` for each endpoint of the undirected edges ``(a, b)``, ``a != b``.

    All vertices in a component share a label, which is one of those vertices. Vertices may be of
    any orderable type.
    """
    edges_df = materialize(edges_df)
    merge_levels = []
    for iteration in count(1):
        merge_levels.append(
            materialize_pass(_select_merge_targets(edges_df, iteration), iteration)
        )
        edges_df = materialize_pass(
            contract_edges(edges_df, merge_levels[-1]).distinct(), iteration
        )
        if edges_df.isEmpty():
            break

    labels_df = merge_levels.pop()
    for level_df in reversed(merge_levels):
        labels_df = materialize(relabel(level_df, "label", labels_df))
    return labels_df


def relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its label from ``(vertex, label)``, if it has one."""
    lookup_df = labels_df.select(
        F.col("vertex").alias(column), F.col("label").alias("_label")
    )
    joined_df = splittable_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(df.columns)


def contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Relabel both endpoints, drop self-loops and order them so ``a < b``. Keeps parallel edges."""
    relabelled_df = relabel(relabel(edges_df, "a", labels_df), "b", labels_df)
    ordered_endpoints = {"a": F.least("a", "b"), "b": F.greatest("a", "b")}
    return relabelled_df.filter(F.col("a") != F.col("b")).withColumns(ordered_endpoints)


def _select_merge_targets(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Return ``(vertex, label)``, where ``label`` is the vertex to merge into.

    The first iteration ranks vertices by natural order instead of by hash, which collapses cliques
    and most star graphs.
    """
    endpoints = F.explode(F.array("a", "b")).alias("vertex")
    if iteration == 1:
        neighbours_df = edges_df.select(endpoints, F.least("a", "b").alias("lower"))
        return neighbours_df.groupBy("vertex").agg(F.min("lower").alias("label"))
    rank_keys = (
        F.struct(F.xxhash64(F.lit(iteration), endpoint), F.col(endpoint).alias("name"))
        for endpoint in "ab"
    )
    neighbours_df = edges_df.select(endpoints, F.least(*rank_keys).alias("lower"))
    targets_df = neighbours_df.groupBy("vertex").agg(
        F.min("lower")["name"].alias("label")
    )
    return relabel(targets_df, "label", targets_df)
