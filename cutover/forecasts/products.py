"""Forecast each product's finish date from historical task durations.

A task is *idle* from the completion of its last prerequisite until a team commits to it, and
then in *work* until it is done. Both durations are estimated per step, and the work duration is
scaled by the team's pace. Durations are accumulated along the open dependencies, and the critical
path determines the finish date.

Using only completed durations would bias the estimate towards short ones, so ongoing durations
are included as right-censored observations with the Kaplan-Meier estimator. The forecast assumes
that no task stalls indefinitely.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.forecasts.traits import build_owner_features
from cutover.functions.constants import look_up
from cutover.functions.dates import (
    SECONDS_PER_DAY,
    SPRINT_DAYS,
    moment,
    seconds_between,
)
from cutover.functions.joins import broadcast_if_small, splittable_join
from cutover.functions.statuses import is_done
from cutover.plans import updates as log
from cutover.plans.longest_chains import compute_longest_chains
from cutover.plans.plan import OWNER_KEY, TASK_ID_COLUMNS, Plan
from cutover.plans.progress import Progress
from cutover.storage.buckets import materialize_bucketed, compute_partition_count
from cutover.vocabulary import COMMITTED, DONE, PRODUCT

# Minimum share of a committed task's expected work that remains, however long it has been running.
MIN_REMAINING_SHARE = 0.5
# Smoothing prior: each team is credited with this many days of work at the average pace.
PRIOR_WORK_DAYS = 60.0


def product_finish_forecast(progress: Progress) -> DataFrame:
    """Return each product's own open task count, expected ``days_left`` and ``finish_date``.

    A finished product has 0 days left, and its finish date is when its last task was done according
    to the log. Both values are null for a product blocked by a dependency cycle.
    """
    time_range = progress.updates.agg(
        F.min("reported_at"), F.max("reported_at")
    ).first()
    log_start, now = map(moment, time_range)
    n_buckets = compute_partition_count(
        progress.plan.spark, progress.plan.tasks.count()
    )
    history_df = materialize_bucketed(
        _build_task_history(progress, n_buckets), "history", ["id_task"], n_buckets
    )
    tasks_df = _with_remaining_days(
        history_df,
        _expected_step_durations(progress.plan, history_df, log_start, now),
        now,
    )
    chains_df = (
        compute_longest_chains(
            progress.plan, tasks_df.filter(~is_done("reported")), (PRODUCT,)
        )
        .groupBy("worked_on")
        .agg(F.count("length").alias("n_settled"), F.max("length").alias("days"))
    )
    products_df = (
        history_df.filter(F.col("type_task") == PRODUCT)
        .groupBy("worked_on")
        .agg(F.count_if(~is_done("reported")), F.max("ended_at"))
        .join(chains_df, "worked_on", "left")
        .toDF("id_product", "n_open_tasks", "ended_at", "n_settled", "days")
    )
    days_left = F.when(
        F.zeroifnull("n_settled") == F.col("n_open_tasks"), F.zeroifnull("days")
    )
    expected_date = F.date_add(now.cast("date"), F.ceil(days_left).cast("int"))
    finish_date = F.when(F.col("n_open_tasks") > 0, expected_date).otherwise(
        F.to_date("ended_at")
    )
    return products_df.select(
        "id_product",
        "n_open_tasks",
        days_left.alias("days_left"),
        finish_date.alias("finish_date"),
    )


def _build_task_history(progress: Progress, n_partitions: int) -> DataFrame:
    """Join each task with its team and its current attempt (see ``_attempts``)."""
    plan = progress.plan
    teams_df = build_owner_features(plan).select(*OWNER_KEY, "scrum_team")
    return (
        plan.tasks_of(plan.owners.join(teams_df, list(OWNER_KEY)))
        .select(*TASK_ID_COLUMNS, "n_prerequisites", "scrum_team")
        .repartition(n_partitions, "id_task")
        .join(_attempts(progress.updates), "id_task", "left")
    )


def _attempts(
    updates_df: DataFrame, busy_updates: int = log.HOT_TASK_THRESHOLD
) -> DataFrame:
    """Return each task's latest ``reported`` status and the start and end of its current attempt.

    For a done task, the end is the first update in its final run of consecutive done updates. For
    a done or committed task, the start is the first update in the run of commitments leading up to
    that state. Updates from before a task was reopened or withdrawn are therefore ignored.

    The log is shuffled once for the window functions. Only hot tasks use joins instead, because
    Spark can split skewed join partitions.
    """

    def last_position(condition: Column) -> Column:
        return F.max(F.when(condition, log.position()))

    def first_reported_at(target_status: str, since_col: str) -> Column:
        is_current = F.col(since_col).isNull() | (log.position() > F.col(since_col))
        return F.min(
            F.when((status == target_status) & is_current, F.col("reported_at"))
        )

    def add_agg_by_window(df: DataFrame, name: str, agg_expr: Column) -> DataFrame:
        return df.withColumn(name, agg_expr.over(Window.partitionBy("task")))

    def add_agg_by_join(df: DataFrame, name: str, agg_expr: Column) -> DataFrame:
        return splittable_join(
            df, df.groupBy("task").agg(agg_expr.alias(name)), ["task"]
        )

    def summarize_attempts(df: DataFrame, add_agg: Callable) -> DataFrame:
        df = add_agg(df, "done_since", last_position(status != DONE))
        interrupts_commitment = (status != COMMITTED) & (
            log.position() <= F.col("done_since")
        )
        df = add_agg(df, "committed_since", last_position(interrupts_commitment))
        return df.groupBy(F.col("task").alias("id_task")).agg(
            F.max(F.struct(*log.POSITION_COLUMNS, "status"))["status"].alias(
                "reported"
            ),
            first_reported_at(COMMITTED, "committed_since").alias("started_at"),
            first_reported_at(DONE, "done_since").alias("ended_at"),
        )

    status = F.coalesce("status", F.lit(""))
    regular_df, hot_df, n_partitions = log.split_hot_tasks(updates_df, busy_updates)
    attempts_df = summarize_attempts(
        regular_df.repartition(n_partitions, "task"), add_agg_by_window
    )
    return (
        attempts_df
        if hot_df is None
        else attempts_df.union(summarize_attempts(hot_df, add_agg_by_join))
    )


def _expected_step_durations(
    plan: Plan, history_df: DataFrame, log_start: Column, now: Column
) -> Column:
    """Return a column with the mean ``idle`` and ``work`` days for each row's step.

    The means come from ``_estimate_mean_durations``. A task with no prerequisites is idle from
    ``log_start``.
    """
    completed_df = history_df.filter(F.col("ended_at").isNotNull()).select(
        *TASK_ID_COLUMNS, "ended_at"
    )
    prerequisites_df = (
        plan.follow(completed_df)
        .groupBy("id_task")
        .agg(F.max("ended_at").alias("released_at"), F.count("*").alias("n_ended"))
    )
    is_unblocked = F.zeroifnull("n_ended") == F.col("n_prerequisites")
    idle_until = F.coalesce("started_at", F.when(~is_done("reported"), now))
    idle_days = _days_between(F.coalesce("released_at", log_start), idle_until)
    idle_days = F.when(
        is_unblocked & idle_days.isNotNull(), F.greatest(idle_days, F.lit(0.0))
    )

    def duration_struct(kind: str, days: Column, end_col: str) -> Column:
        has_ended = F.isnotnull(end_col).alias("ended")
        return F.struct(F.lit(kind).alias("kind"), days.alias("days"), has_ended)

    durations = F.array(
        duration_struct("idle", idle_days, "started_at"),
        duration_struct("work", _days_worked(now), "ended_at"),
    )
    durations_df = (
        history_df.join(prerequisites_df, "id_task", "left")
        .select("step", F.inline(durations))
        .dropna()
    )
    means_by_step = defaultdict(dict)
    for step, kind, mean_all, mean_ended in _estimate_mean_durations(
        durations_df
    ).collect():
        means_by_step[step][kind] = {"of_all": mean_all, "of_ended": mean_ended}
    means_type = "struct<of_all: double, of_ended: double>"
    return look_up(
        F.col("step"), means_by_step, f"struct<idle: {means_type}, work: {means_type}>"
    )


def _estimate_mean_durations(durations_df: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier mean and the mean of completed durations, per step and kind.

    The Kaplan-Meier mean is conditional on the duration eventually ending. The weight of a censored
    duration is redistributed to longer ones. Durations are binned first, so the window functions
    process only one row per day.
    """
    daily_df = durations_df.groupBy("step", "kind", F.floor("days").alias("day")).agg(
        F.count("*").alias("n"),
        F.count_if("ended").alias("n_ended"),
        F.sum(F.when(F.col("ended"), F.col("days"))).alias("days"),
    )
    step_window = Window.partitionBy("step", "kind")
    n_at_risk = F.sum("n").over(step_window.orderBy(F.desc("day")))
    preceding_window = step_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    survival = F.product(1 - F.col("n_ended") / F.col("n_lasting")).over(
        preceding_window
    )
    weight = F.coalesce(survival, F.lit(1.0)) / F.col("n_lasting")
    return (
        daily_df.withColumn("n_lasting", n_at_risk)
        .withColumn("weight", weight)
        .groupBy("step", "kind")
        .agg(
            F.try_divide(
                *(F.sum(F.col("weight") * F.col(name)) for name in ("days", "n_ended"))
            ),
            F.try_divide(F.sum("days"), F.sum("n_ended")),
        )
    )


def _with_remaining_days(
    history_df: DataFrame, step_means: Column, now: Column
) -> DataFrame:
    """Add ``cost``, the number of days an open task still needs once it is unblocked.

    The work duration of a step with no history defaults to one sprint.
    """
    actual_days = F.sum(_days_worked(now))
    expected_days = F.sum(step_means.work.of_ended)
    pace = (actual_days + PRIOR_WORK_DAYS) / (expected_days + PRIOR_WORK_DAYS)
    completed_df = history_df.filter(
        is_done("reported") & _days_worked(now).isNotNull()
    )
    team_pace_df = completed_df.groupBy("scrum_team").agg(pace.alias("pace"))

    work_days = F.coalesce(step_means.work.of_all, F.lit(SPRINT_DAYS)) * F.coalesce(
        "pace", F.lit(1.0)
    )
    remaining_work_days = work_days - F.zeroifnull(
        _days_between(F.col("started_at"), now)
    )
    days_if_started = F.greatest(remaining_work_days, work_days * MIN_REMAINING_SHARE)
    days_if_not_started = F.zeroifnull(step_means.idle.of_all) + work_days
    remaining_days = F.when(F.col("reported") == COMMITTED, days_if_started).otherwise(
        days_if_not_started
    )
    with_pace_df = splittable_join(
        history_df, broadcast_if_small(team_pace_df), ["scrum_team"], "left"
    )
    return with_pace_df.withColumn("cost", remaining_days)


def _days_worked(now: Column) -> Column:
    end = F.when(is_done("reported"), F.col("ended_at")).otherwise(now)
    days = _days_between(F.col("started_at"), end)
    return F.when(days >= 0, days)


def _days_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_DAY
