"""Status history and transitions, in log order.

Most tasks have only a few updates and use a regular window. Hot tasks are detected first and
sequenced in slices, so no task's history has to fit in a single partition. The partition count
scales with the size of the log, which keeps partition size stable.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.ordering import in_sequence, in_sliced_sequence
from cutover.plans import updates as log
from cutover.plans.plan import OWNER_KEY, Plan
from cutover.plans.updates import HOT_TASK_THRESHOLD, POSITION_COLUMNS


def status_history(
    updates: DataFrame, busy_updates: int = HOT_TASK_THRESHOLD
) -> DataFrame:
    """Return one version per run of consecutive updates in which a task's status is unchanged."""

    def build_versions(df: DataFrame, sequence_fn: Callable) -> DataFrame:
        previous = F.col("previous")
        run_starts = (
            sequence_fn(df, ["task"], POSITION_COLUMNS, ["status"])
            .filter(previous.isNull() | ~previous.status.eqNullSafe(F.col("status")))
            .select(
                *df.columns,
                F.col("row_no").alias("start"),
                F.col("n_rows").alias("n_all")
            )
        )
        run_end = F.coalesce("next.start", F.col("n_all") + 1)
        return sequence_fn(
            run_starts, ["task"], POSITION_COLUMNS, ["start", *POSITION_COLUMNS]
        ).select(
            "task",
            F.col("row_no").alias("version_no"),
            "status",
            (run_end - F.col("start")).alias("n_updates"),
            F.col("batch_seq").alias("from_batch"),
            F.col("row_seq").alias("from_row"),
            F.col("next.batch_seq").alias("to_batch"),
            F.col("next.row_seq").alias("to_row"),
            F.col("next").isNull().alias("is_current"),
        )

    regular_df, hot_df, n_partitions = _split_log_by_skew(updates, busy_updates)
    history = build_versions(
        log.deduplicate_updates(regular_df.repartition(n_partitions, "task")),
        in_sequence,
    )
    if hot_df is None:
        return history
    return history.union(
        build_versions(log.deduplicate_updates(hot_df), in_sliced_sequence)
    )


def status_transitions(
    plan: Plan, updates: DataFrame, busy_updates: int = HOT_TASK_THRESHOLD
) -> DataFrame:
    """Count transitions between reported statuses for each template step."""

    def resolve_task_keys(df: DataFrame) -> DataFrame:
        resolved = plan.locate(df.withColumnRenamed("task", "id_task"))
        return resolved.filter(F.isnotnull("type_task")).select(
            *task_key, "status", *POSITION_COLUMNS
        )

    def count_per_task(df: DataFrame, sequence_fn: Callable) -> DataFrame:
        # A duplicate sorts directly after its original, so it never counts as a transition.
        return (
            sequence_fn(df, task_key, [*POSITION_COLUMNS, "status"], ["status"])
            .filter(~F.col("previous.status").eqNullSafe(F.col("status")))
            .groupBy(*task_key, F.col("previous.status").alias("before"), "status")
            .count()
            .toDF(*task_key, "from_status", "to_status", "count")
            .join(plan.owners, list(OWNER_KEY), "semi")
        )

    task_key = [*reversed(OWNER_KEY), "step"]
    regular_df, hot_df, n_partitions = _split_log_by_skew(updates, busy_updates)
    # Repartition by owner so the window, the per-task count and the join share one shuffle.
    counts = count_per_task(
        resolve_task_keys(regular_df).repartition(n_partitions, *OWNER_KEY), in_sequence
    )
    if hot_df is not None:
        counts = counts.union(
            count_per_task(
                resolve_task_keys(log.deduplicate_updates(hot_df)), in_sliced_sequence
            )
        )
    return counts.groupBy("step", "from_status", "to_status").agg(
        F.sum("count").alias("n_transitions"), F.count("*").alias("n_tasks")
    )


def _split_log_by_skew(updates: DataFrame, busy_updates: int) -> log.SplitLog:
    return log.split_hot_tasks(
        updates.select("task", "status", *POSITION_COLUMNS), busy_updates
    )
