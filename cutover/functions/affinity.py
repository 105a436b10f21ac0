"""Linear embedding of a graph that places strongly connected vertices close together.

Each cluster is repeatedly merged with its highest-affinity neighbour, and the leaves of the
resulting hierarchy are ordered from left to right (Aydin, Bateni and Mirrokni, "Distributed
balanced partitioning via linear embedding", WSDM 2016). Affinity is the edge weight between two
clusters normalised by their *volumes* (total incident edge weight), which down-weights hubs.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.components import contract_edges, relabel
from cutover.functions.joins import splittable_join
from cutover.session import run_concurrently
from cutover.storage.scratch import materialize, materialize_pass


def order_by_affinity(volumes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign each ``(vertex, volume)`` row its connected ``component`` and a ``place`` sort key.

    ``edges_df`` holds undirected edges ``(a, b, weight)`` with ``a != b``. Clusters are merged
    iteratively until no edges remain between them.
    """
    merge_levels = [volumes_df.select("vertex", F.col("vertex").alias("label"))]
    for iteration in count(1):
        summed_edges_df = edges_df.groupBy("a", "b").agg(
            F.sum("weight").alias("weight")
        )
        edges_df, volumes_df = run_concurrently(
            edges_df.sparkSession,
            *(
                partial(materialize_pass, df, iteration)
                for df in (summed_edges_df, volumes_df)
            ),
        )
        if edges_df.isEmpty():
            break
        merge_levels.append(
            materialize_pass(
                _cluster_by_nearest_neighbour(_symmetrize_edges(edges_df, volumes_df)),
                iteration,
            )
        )
        edges_df = contract_edges(edges_df, merge_levels[-1])
        merged_df = (
            volumes_df.join(merge_levels[-1], "vertex")
            .groupBy("label")
            .agg(F.sum("volume"))
        )
        volumes_df = merged_df.toDF("vertex", "volume")

    initial_columns = {
        "component": F.col("label"),
        "place": F.array().cast("array<bigint>"),
    }
    embedding_df = (
        merge_levels[0].drop("vertex").withColumns(initial_columns).filter(F.lit(False))
    )
    for merged_df in reversed(merge_levels):
        # A cluster with no sort key yet had no remaining edges, so it is a complete component.
        sort_key = F.array_append(F.coalesce("place", F.array()), F.xxhash64("vertex"))
        embedding_df = materialize(
            splittable_join(merged_df, embedding_df, ["label"], "left").select(
                F.col("vertex").alias("label"),
                F.coalesce("component", "label").alias("component"),
                sort_key.alias("place"),
            )
        )
    return embedding_df.withColumnRenamed("label", "vertex")


def _symmetrize_edges(edges_df: DataFrame, volumes_df: DataFrame) -> DataFrame:
    """Return each edge in both directions as ``(vertex, other, weight, volume)``.

    ``volume`` is the volume of ``other``.
    """
    symmetric_df = edges_df.union(edges_df.select("b", "a", "weight")).toDF(
        "vertex", "other", "weight"
    )
    with_volumes_df = splittable_join(
        symmetric_df, volumes_df.withColumnRenamed("vertex", "other"), ["other"]
    )
    return with_volumes_df.select(*symmetric_df.columns, "volume")


def _cluster_by_nearest_neighbour(edges_df: DataFrame) -> DataFrame:
    affinity = F.struct(F.col("weight") / F.col("volume"), F.xxhash64("other"))
    nearest_df = materialize(
        edges_df.groupBy("vertex").agg(F.max_by("other", affinity).alias("label"))
    )
    # Mutual nearest neighbours would only swap labels, so assign both the smaller label.
    is_mutual = F.col("onward") == F.col("vertex")
    parent = F.when(is_mutual, F.least("vertex", "label")).otherwise(F.col("label"))
    two_hop_df = splittable_join(
        nearest_df, nearest_df.toDF("label", "onward"), ["label"]
    )
    parents_df = two_hop_df.select("vertex", parent.alias("label"))
    return relabel(parents_df, "label", parents_df)
