"""Data quality checks for the status log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import look_up
from cutover.functions.dates import seconds_between
from cutover.functions.joins import broadcast_if_small, splittable_join
from cutover.functions.text import normalize_name, normalize_name_str, strip
from cutover.plans import updates as log
from cutover.plans.plan import Plan
from cutover.plans.updates import POSITION_COLUMNS
from cutover.storage.scratch import materialize
from cutover.vocabulary import STATUSES


def latest_status(updates: DataFrame) -> DataFrame:
    """Compact the log to each task's latest status and its number of updates."""
    return (
        log.group_by_task(log.deduplicate_updates(updates))
        .agg(
            F.max(F.struct(*POSITION_COLUMNS, "status")).alias("last"),
            F.count("*").alias("n_updates"),
        )
        .select("task", "last.status", "last.batch_seq", "last.row_seq", "n_updates")
    )


def find_unknown_task_updates(
    plan: Plan, updates: DataFrame, named: DataFrame | None = None
) -> DataFrame:
    """Return updates for tasks not in the plan, suggesting a task with the same normalized name.

    If the log's distinct tasks are already available, pass them as ``named`` (column ``id_task``).
    """
    updates = updates.select(*POSITION_COLUMNS, "task", "status")
    unknown = log.filter_unknown_tasks(updates, plan, named).distinct()
    unknown = materialize(unknown.withColumn("folded", normalize_name("task")))
    # Normalization is slow, so run it once per owner and once per step rather than per task.
    normalized_steps = {
        step.id: normalize_name_str(step.id) for step in plan.template.task_steps
    }
    candidates = (
        plan.tasks_of(plan.owners.withColumn("folded", normalize_name("worked_on")))
        .withColumn(
            "folded", F.concat("folded", look_up(F.col("step"), normalized_steps))
        )
        .join(broadcast_if_small(unknown.select("folded").distinct()), "folded", "semi")
        .groupBy("folded")
        .agg(F.count("*").alias("n_candidates"), F.min("id_task").alias("suggestion"))
    )
    return splittable_join(unknown, candidates, ["folded"], "left").select(
        *updates.columns,
        F.zeroifnull("n_candidates").alias("n_candidates"),
        "suggestion"
    )


def suggested_status() -> Column:
    """Return the standard status that ``status`` differs from only in case or padding, else null."""
    normalized = F.lower(strip("status"))
    return F.when(
        (F.col("status") != normalized) & normalized.isin(*STATUSES), normalized
    )


def audit_status_vocabulary(updates: DataFrame) -> DataFrame:
    """Return usage counts per status value, with suggested corrections for non-standard values."""
    distinct_updates = (
        updates.select("status", *POSITION_COLUMNS).dropna(subset="status").distinct()
    )
    return (
        distinct_updates.groupBy("status")
        .agg(F.count("*").alias("n_updates"))
        .join(
            log.get_latest_updates(updates).groupBy("status").count(), "status", "left"
        )
        .select(
            "status",
            "n_updates",
            F.zeroifnull("count").alias("n_current"),
            F.col("status").isin(*STATUSES).alias("is_standard"),
            suggested_status().alias("suggestion"),
        )
    )


def late_overrides(updates: DataFrame) -> DataFrame:
    """Return tasks where a late-arriving update overrode a different, more recently dated status."""
    last_logged = F.col("winner")
    last_reported = F.col("newest")
    return (
        log.group_by_task(updates)
        .agg(
            F.max(F.struct(*POSITION_COLUMNS, "status", "reported_at")).alias("winner"),
            F.max(F.struct("reported_at", *POSITION_COLUMNS, "status")).alias("newest"),
        )
        .filter(last_logged.reported_at < last_reported.reported_at)
        .filter(~last_logged.status.eqNullSafe(last_reported.status))
        .select(
            "task",
            "winner.status",
            "winner.batch_seq",
            "winner.row_seq",
            last_reported.status.alias("newest_status"),
            seconds_between(last_logged.reported_at, last_reported.reported_at).alias(
                "seconds_behind"
            ),
        )
    )
