"""Sprint commitment metrics: delivery rates, lead times and stale commitments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions import dates
from cutover.functions.dates import SECONDS_PER_DAY, SPRINT_DAYS
from cutover.functions.joins import splittable_join
from cutover.functions.statuses import percentage
from cutover.plans import updates as log
from cutover.plans.plan import OWNER_KEY, Plan
from cutover.vocabulary import COMMITTED, DONE

LEAD_TIME_PERCENTILES = (50, 90, 99)
PERCENTILE_ACCURACY = 10_000


def sprint_delivery(
    plan: Plan, updates: DataFrame, first_sprint: date = dates.FIRST_SPRINT
) -> DataFrame:
    """Count the committed, delivered and carried-over product tasks per sprint and team."""
    status = F.col("status")
    sprint = F.col("sprint_start")
    previous_sprint = F.lag(sprint).over(Window.partitionBy("id_task").orderBy(sprint))
    commitments = (
        log.updates_with_timestamp(log.updates_with_task(updates))
        .filter(status.isin(COMMITTED, DONE))
        .groupBy(
            F.col("task").alias("id_task"),
            dates.sprint_start(F.col("reported_at"), first_sprint).alias(
                "sprint_start"
            ),
        )
        .agg(*(F.bool_or(status == value).alias(value) for value in (COMMITTED, DONE)))
        .filter(F.col(COMMITTED))
        .withColumn("carried_in", F.datediff(sprint, previous_sprint) == SPRINT_DAYS)
    )
    return (
        plan.locate(commitments)
        .join(plan.teams, list(OWNER_KEY))
        .groupBy("sprint_start", "scrum_team")
        .agg(
            F.count("*").alias("n_committed"),
            F.count_if(DONE).alias("n_delivered"),
            F.count_if("carried_in").alias("n_carried_in"),
        )
        .withColumn("pct_delivered", percentage("n_delivered", "n_committed"))
    )


def stale_commitments(plan: Plan, updates: DataFrame) -> DataFrame:
    """Return tasks that have been continuously in committed status for more than a sprint."""
    is_committed = F.col("status").eqNullSafe(COMMITTED)
    last_non_committed = (
        log.group_by_task(updates.filter(~is_committed))
        .agg(F.max(log.position()).alias("last_break"))
        .select("task", "last_break")
    )
    as_of = dates.moment(log.get_last_reported_at(updates))
    committed_since = F.col("since")
    stale_tasks = (
        splittable_join(
            log.updates_with_timestamp(updates.filter(is_committed)),
            last_non_committed,
            ["task"],
            "left",
        )
        .filter(F.col("last_break").isNull() | (log.position() > F.col("last_break")))
        .groupBy(F.col("task").alias("id_task"))
        .agg(F.min("reported_at").alias("since"))
        .filter(committed_since < as_of - dates.days(SPRINT_DAYS))
    )
    return plan.known(stale_tasks).select(
        "id_task",
        *OWNER_KEY,
        committed_since.cast("date").alias("committed_on"),
        (dates.seconds_between(committed_since, as_of) / SECONDS_PER_DAY)
        .cast("int")
        .alias("days_open"),
    )


def get_commitment_times(updates: DataFrame) -> DataFrame:
    """Return each task's first commitment time and its first done time at or after that, if any."""
    timestamped_updates = log.updates_with_timestamp(
        log.updates_with_task(updates)
    ).withColumnRenamed("task", "id_task")
    start_times = (
        timestamped_updates.filter(F.col("status") == COMMITTED)
        .groupBy("id_task")
        .agg(F.min("reported_at").alias("started_at"))
    )
    end_times = (
        splittable_join(
            timestamped_updates.filter(F.col("status") == DONE),
            start_times,
            ["id_task"],
        )
        .filter(F.col("reported_at") >= F.col("started_at"))
        .groupBy("id_task")
        .agg(F.min("reported_at").alias("ended_at"))
    )
    return start_times.join(end_times, "id_task", "left")


def approx_lead_times(plan: Plan, updates: DataFrame) -> DataFrame:
    """Estimate percentiles of the committed-to-done lead time, in seconds, per template step."""
    lead_time = dates.seconds_between(F.col("started_at"), F.col("ended_at"))
    quantiles = [percentile / 100 for percentile in LEAD_TIME_PERCENTILES]
    estimates = F.percentile_approx(lead_time, quantiles, PERCENTILE_ACCURACY)
    return (
        plan.known(get_commitment_times(updates).filter(F.col("ended_at").isNotNull()))
        .groupBy("step")
        .agg(
            F.count("*").alias("n_tasks"),
            *(
                estimates[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(LEAD_TIME_PERCENTILES)
            ),
        )
    )
