"""Aggregate per-tile similarity links into one row per item, without materializing pairs.

Items with identical content form one *node*. A task compares a tile's *hosts* (build side) with its
*visitors* (probe side) and emits only each node's link count and one node it is connected to.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.components import connected_components
from cutover.functions.joins import splittable_join, union_all
from cutover.functions.workers import register_pickle_by_value
from cutover.storage.scratch import as_table

register_pickle_by_value(__name__)

LINK_STATS_SCHEMA = "node binary, n_links bigint, root binary"


class LinkAccumulator:
    """Accumulate one tile's link counts and spanning forest as ``LINK_STATS_SCHEMA`` rows."""

    def __init__(self, hosts: Sequence[bytes], n_copies: Sequence[int]):
        self._hosts = pa.array(hosts, pa.binary())
        self._n_copies = np.asarray(n_copies, np.int64)
        self._n_links = np.zeros(len(hosts), np.int64)
        self._roots = np.arange(len(hosts))
        self._visits: list[tuple[bytes, int, int]] = []

    def link(self, visitor: bytes, n_copies: int, host_indices: np.ndarray) -> None:
        """Record links between a visitor and the hosts at ``host_indices``, which must be unique."""
        if not len(host_indices):
            return
        self._n_links[host_indices] += n_copies
        roots = self._roots[host_indices]
        root = roots.min()
        if roots.max() != root:
            self._roots[np.isin(self._roots, roots)] = root
        self._visits.append((visitor, self._n_copies[host_indices].sum(), root))

    def rows(self) -> list[pa.RecordBatch]:
        """Return one row for each visitor and each host with at least one link."""
        if not self._visits:
            return []
        visitors, n_links, visitor_roots = zip(*self._visits)
        linked_hosts = np.flatnonzero(self._n_links)
        columns = {
            "node": pa.concat_arrays(
                [pa.array(visitors, pa.binary()), self._hosts.take(linked_hosts)]
            ),
            "n_links": np.concatenate([n_links, self._n_links[linked_hosts]]),
            "root": self._hosts.take(
                self._roots[np.concatenate([visitor_roots, linked_hosts])]
            ),
        }
        return [pa.record_batch(columns)]


def collapse_exact_duplicates(items: DataFrame, *shared_cols: str) -> DataFrame:
    """Group ``(id, row_key, node)`` items by node, with ``n_copies`` and the ``first`` item.

    ``shared_cols`` are additional columns that are identical across duplicates. Duplicates are
    aggregated map-side, so even a very large group shuffles only one row per task.
    """
    return (
        items.filter(F.isnotnull("node"))
        .groupBy("node")
        .agg(
            F.count("*").alias("n_copies"),
            F.min(_canonical_sort_key()).alias("first"),
            *(F.first(column).alias(column) for column in shared_cols),
        )
    )


def assign_duplicate_clusters(
    items: DataFrame, nodes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Return ``(id, row_key, n_links, class_id, kept)`` for each ``(id, row_key, node)`` item.

    A cluster is a connected component of the link graph. Its ``class_id`` is its smallest id, and
    the item with that id is ``kept``. An item with a null node has no links and is its own cluster.
    """
    link_stats = as_table(link_stats, "tallies")
    edges = (
        link_stats.filter(F.col("node") != F.col("root"))
        .select("node", "root")
        .toDF("a", "b")
    )
    partial_stats = [
        nodes.select("node", "first", (F.col("n_copies") - 1).alias("n_links")),
        link_stats.select("node", "n_links"),
        connected_components(edges).withColumnRenamed("vertex", "node"),
    ]
    node_stats = (
        union_all(partial_stats)
        .groupBy("node")
        .agg(
            F.min("first").alias("first"),
            F.sum("n_links").alias("n_links"),
            F.coalesce(F.min("label"), "node").alias("label"),
        )
    )
    linked_nodes = as_table(node_stats.filter(F.col("n_links") > 0), "linked")
    canonical_items = linked_nodes.groupBy("label").agg(F.min("first").alias("leader"))
    clusters = splittable_join(linked_nodes, canonical_items, ["label"]).select(
        "node", "n_links", "leader"
    )
    canonical_item = F.coalesce("leader", _canonical_sort_key())
    return splittable_join(items, clusters, ["node"], "left").select(
        "id",
        "row_key",
        F.zeroifnull("n_links").alias("n_links"),
        canonical_item["id"].alias("class_id"),
        (canonical_item["row_key"] == F.col("row_key")).alias("kept"),
    )


def _canonical_sort_key() -> Column:
    return F.struct(F.isnull("id").alias("unnamed"), "id", "row_key")
