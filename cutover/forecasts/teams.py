"""Forecast when each team will finish, based on its recent velocity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.dates import moment, week_start
from cutover.functions.statuses import is_done
from cutover.plans import updates as log
from cutover.plans.plan import Plan, generate_tasks
from cutover.vocabulary import DONE

VELOCITY_WINDOW_WEEKS = 12


def team_finish_forecast(
    plan: Plan, updates_df: DataFrame, n_weeks: int = VELOCITY_WINDOW_WEEKS
) -> DataFrame:
    """Return each team's open task count, velocity over the last ``n_weeks``, and weeks left.

    Velocity is the least-squares slope of the cumulative weekly count of tasks ever done. The slope
    is linear in the counts, and a task first done in week ``j`` of ``0 .. n - 1`` contributes
    ``6 j (n - j) / (n**3 - n)`` to it, so the weekly counts never need to be computed.
    """
    plan.require_distinct_ids()
    history_df = log.group_by_task(updates_df).agg(
        F.max_by("status", log.position()).alias("reported"),
        F.min(F.when(F.col("status") == DONE, F.col("reported_at"))).alias(
            "first_done"
        ),
    )
    current_week = week_start(moment(log.get_last_reported_at(updates_df)))
    weeks_ago = (F.datediff(current_week, week_start(F.col("first_done"))) / 7).cast(
        "bigint"
    )
    week_idx = F.greatest(n_weeks - 1 - weeks_ago, F.lit(0))
    weeks_left = F.try_divide("n_open", "tasks_per_week")
    return (
        generate_tasks(plan.template, plan.teams)
        .join(history_df.withColumnRenamed("task", "id_task"), "id_task", "left")
        .groupBy("scrum_team")
        .agg(
            F.count_if(~is_done("reported")).alias("n_open"),
            (
                F.sum(6 * week_idx * (n_weeks - week_idx)) / (n_weeks**3 - n_weeks)
            ).alias("tasks_per_week"),
        )
        .withColumn(
            "weeks_left", F.when(F.col("n_open") == 0, 0.0).otherwise(weeks_left)
        )
    )
