"""Weekly progress and reporting activity. Updates without a timestamp are ignored.

Windows in this module run over weekly rows, so their size is bounded by the number of weeks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.constants import typed_literal
from cutover.functions.dates import week_start
from cutover.functions.joins import union_all
from cutover.functions.sets import hll_sketch
from cutover.functions.statuses import done_count_delta, report_status
from cutover.plans import updates as log
from cutover.plans.plan import Plan
from cutover.plans.updates import POSITION_COLUMNS
from cutover.session import run_concurrently
from cutover.storage.scratch import materialize
from cutover.vocabulary import WAITING


def weekly_burnup(plan: Plan, updates: DataFrame) -> DataFrame:
    """Count tasks per type and status as of the end of each week that has an update.

    Rather than building a report per week, this propagates status changes to dependent tasks
    and takes a running sum, so the cost scales with the update log, not with tasks times weeks.
    """
    timestamped_updates = log.updates_with_timestamp(updates).withColumn(
        "week", week_start(F.col("reported_at"))
    )
    status_changes, weeks, plan = run_concurrently(
        plan.spark,
        lambda: materialize(_weekly_status_changes(timestamped_updates)),
        lambda: sorted(
            row.week.isoformat()
            for row in timestamped_updates.select("week").distinct().collect()
        ),
        lambda: plan.materialized,
    )
    all_weeks = typed_literal(weeks, "array<date>")
    initial_deltas = plan.tasks.select(
        "type_task", F.get(all_weeks, 0), F.lit(WAITING), F.lit(1)
    )
    status_window = Window.partitionBy("type_task", "status").orderBy("week")
    running_counts = (
        _compute_status_deltas(plan, status_changes)
        .union(initial_deltas)
        .groupBy("type_task", "status", "week")
        .agg(F.sum("change").alias("change"))
        .withColumn("n_tasks", F.sum("change").over(status_window))
        .withColumn("until", F.lead("week").over(status_window))
        .filter(F.col("n_tasks") > 0)
    )
    valid_from = F.col("week")
    valid_to = F.col("until")
    covered_weeks = F.filter(
        all_weeks,
        lambda week: (week >= valid_from) & (valid_to.isNull() | (week < valid_to)),
    )
    return running_counts.select(
        F.explode(covered_weeks).alias("week_start"), "type_task", "status", "n_tasks"
    )


def estimate_active_tasks(updates: DataFrame) -> DataFrame:
    """Estimate the distinct tasks with updates per week, over a rolling four weeks, and to date."""
    date_window = Window.orderBy(F.unix_date("week_start"))
    windows = {
        "n_four_weeks": date_window.rangeBetween(-21, Window.currentRow),
        "n_to_date": date_window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    return (
        log.updates_with_timestamp(log.updates_with_task(updates))
        .groupBy(week_start(F.col("reported_at")).alias("week_start"))
        .agg(hll_sketch("task").alias("tasks"))
        .select(
            "week_start",
            F.hll_sketch_estimate("tasks").alias("n_week"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg("tasks").over(window)).alias(name)
                for name, window in windows.items()
            ),
        )
    )


def _weekly_status_changes(timestamped_updates: DataFrame) -> DataFrame:
    """Return the weeks in which a task's latest status changed from ``before`` to ``reported``."""
    task_window = Window.partitionBy("id_task").orderBy("week")
    return (
        log.updates_with_task(timestamped_updates)
        .groupBy(F.col("task").alias("id_task"), "week")
        .agg(F.max(F.struct(*POSITION_COLUMNS, "status")).alias("last"))
        .select(
            "id_task",
            "week",
            F.max("last").over(task_window)["status"].alias("reported"),
        )
        .withColumn("before", F.lag("reported").over(task_window))
        .filter(~F.col("reported").eqNullSafe(F.col("before")))
    )


def _compute_status_deltas(plan: Plan, status_changes: DataFrame) -> DataFrame:
    """Emit -1 for the old status and +1 for the new one whenever a task's report status changes."""
    done_deltas = status_changes.select(
        "id_task", "week", done_count_delta("before", "reported").alias("change")
    )
    prerequisite_deltas = plan.follow(
        plan.locate(done_deltas.filter(F.col("change") != 0))
    )
    events = [
        prerequisite_deltas.groupBy("id_task", "week").agg(
            F.sum("change").alias("change")
        ),
        status_changes.select(
            "id_task", "week", F.struct("week", "reported").alias("report")
        ),
    ]
    # A task has at most two events per week, and the range frame gives both the same state.
    task_window = Window.partitionBy("id_task").orderBy("week")
    delta_structs = [
        F.struct(F.col(status_column).alias("status"), F.lit(delta).alias("change"))
        for status_column, delta in (("old", -1), ("new", 1))
    ]
    return (
        union_all(events)
        .join(plan.tasks, "id_task")
        .withColumn("reported", F.max("report").over(task_window)["reported"])
        .withColumn("n_done_prerequisites", F.sum("change").over(task_window))
        .withColumn("new", report_status())
        .withColumn("old", F.lag("new", default=WAITING).over(task_window))
        .filter(F.col("new") != F.col("old"))
        .select("type_task", "week", F.inline(F.array(*delta_structs)))
    )
