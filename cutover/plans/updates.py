"""Transformations on the log of status updates.

Updates are ordered by ``POSITION_COLUMNS``: the status file they came from, then the row within
that file. The highest position takes precedence regardless of ``reported_at``, and rows with
the same position are duplicates. A null status retracts the previous report.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cutover.functions.joins import broadcast_if_small, splittable_join
from cutover.plans.plan import Plan
from cutover.storage.buckets import compute_partition_count

POSITION_COLUMNS = ("batch_seq", "row_seq")
HOT_TASK_THRESHOLD = 100_000

# Hot tasks are detected via hash buckets, sized so this many average buckets add up to the threshold.
_BUCKETS_PER_HOT_TASK = 64


class SplitLog(NamedTuple):
    """Updates split into ``ordinary`` tasks, which fit in ``n_partitions``, and any hot (``busy``) tasks."""

    ordinary: DataFrame
    busy: DataFrame | None
    n_partitions: int


def position() -> Column:
    """Return an update's log position as a sortable struct."""
    return F.struct(*POSITION_COLUMNS)


def updates_with_task(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null ``task``, whether or not it exists in the plan."""
    return updates.filter(F.col("task").isNotNull())


def updates_with_timestamp(updates: DataFrame) -> DataFrame:
    """Return the updates with a non-null ``reported_at``."""
    return updates.filter(F.col("reported_at").isNotNull())


def get_last_reported_at(updates: DataFrame) -> datetime | None:
    """Return the latest timestamp in the log, which analyses use as the current time."""
    return updates.agg(F.max("reported_at")).first()[0]


def deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Return the distinct updates, keeping only task, status and position."""
    return updates.select("task", "status", *POSITION_COLUMNS).distinct()


def group_by_task(updates: DataFrame) -> GroupedData:
    """Group the updates by task, excluding null tasks.

    Spark uses sort-based aggregation for strings and structs. Putting a hash first in the
    grouping key lets that sort compare numbers instead of strings.
    """
    return updates_with_task(updates).groupBy(
        F.xxhash64("task").alias("digest"), "task"
    )


def split_hot_tasks(
    updates: DataFrame, threshold: int = HOT_TASK_THRESHOLD
) -> SplitLog:
    """Split off the tasks with more than ``threshold`` updates, and drop updates with a null task.

    Counting per task would hold every id in memory, so updates are counted per hash bucket first,
    then per task only within the few buckets large enough to contain a hot task.
    """
    n_rows, updates = updates.count(), updates_with_task(updates)
    n_partitions = compute_partition_count(updates.sparkSession, n_rows)
    n_buckets = _BUCKETS_PER_HOT_TASK * n_rows // max(threshold, 1) + 1
    bucketed = updates.select(
        "task", F.pmod(F.xxhash64("task"), F.lit(n_buckets)).alias("group")
    )

    def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
        return broadcast_if_small(
            df.groupBy(key).count().filter(F.col("count") > threshold)
        )

    if (hot_buckets := find_hot_keys(bucketed, "group")).isEmpty():
        return SplitLog(updates, None, n_partitions)
    if (
        hot_tasks := find_hot_keys(
            splittable_join(bucketed, hot_buckets, ["group"], "semi"), "task"
        )
    ).isEmpty():
        return SplitLog(updates, None, n_partitions)
    splits = (
        splittable_join(updates, hot_tasks, ["task"], how) for how in ("anti", "semi")
    )
    return SplitLog(*splits, n_partitions)


def get_latest_updates(updates: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest update for each task, from a batch or streaming DataFrame.

    This is a plain aggregation, so hot tasks are partially aggregated before the shuffle.
    """
    columns = ("status", *POSITION_COLUMNS, *extra_cols)
    latest = F.max(F.struct(*POSITION_COLUMNS, "status", *extra_cols)).alias("last")
    return (
        group_by_task(updates)
        .agg(latest)
        .select("task", *(f"last.{column}" for column in columns))
    )


def get_last_reports(updates: DataFrame) -> DataFrame:
    """Like ``get_latest_updates``, with task table columns: ``id_task``, ``reported`` and the position.

    The shuffle key is the task id alone, which matches the bucketing of those tables.
    """
    latest = F.max(F.struct(*POSITION_COLUMNS, "status")).alias("last")
    latest_df = (
        updates_with_task(updates).groupBy(F.col("task").alias("id_task")).agg(latest)
    )
    position_cols = (f"last.{column}" for column in POSITION_COLUMNS)
    return latest_df.select(
        "id_task", F.col("last.status").alias("reported"), *position_cols
    )


def filter_unknown_tasks(
    updates: DataFrame, plan: Plan, named: DataFrame | None = None
) -> DataFrame:
    """Return the updates whose task is null or not in the plan.

    The unknown ids are computed first, so the log itself can usually be filtered without a
    shuffle. If the log's distinct tasks are already available as ``id_task``, pass them as ``named``.
    """
    if named is None:
        named = (
            updates_with_task(updates).select(F.col("task").alias("id_task")).distinct()
        )
    return filter_null_or_matching_tasks(updates, plan.unknown(named))


def filter_null_or_matching_tasks(updates: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return the updates whose task is null or matches an ``id_task`` in ``tasks``."""
    task_ids = broadcast_if_small(tasks.select(F.col("id_task").alias("task")))
    matched = splittable_join(updates_with_task(updates), task_ids, ["task"], "semi")
    return updates.filter(F.col("task").isNull()).unionByName(matched)
