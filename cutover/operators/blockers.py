"""Find ready tasks, blocked tasks and their blockers, based on direct prerequisites.

Only open tasks matter here, so these queries get cheaper as the migration progresses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import splittable_join
from cutover.functions.ordering import rank_by_count
from cutover.functions.statuses import open_task_status
from cutover.plans.plan import OWNER_KEY, TASK_ID_COLUMNS
from cutover.plans.progress import Progress
from cutover.storage.scratch import materialize
from cutover.vocabulary import COMMITTED, DONE, PRODUCT, READY


def find_ready_tasks(progress: Progress) -> DataFrame:
    """Return the tasks ready for a sprint; ``derived`` flags those with no reported status."""
    ready = progress.tasks.filter(F.col("status") == READY)
    return ready.join(progress.plan.teams, list(OWNER_KEY), "left").select(
        "id_task",
        "description",
        *OWNER_KEY,
        F.col("reported").isNull().alias("derived"),
        "scrum_team",
        "n_dependents",
    )


def find_task_blockers(progress: Progress) -> DataFrame:
    """Return each open task that has open prerequisites, with their count and smallest id."""
    blocked = _with_blockers(progress).filter(F.col("n_open") > 0)
    return blocked.select(
        "id_task", "status", "n_prerequisites", "n_open", "n_committed", "first_blocker"
    )


def unlock_ranking(progress: Progress) -> DataFrame:
    """Rank open tasks by the number of unreported tasks for which they are the only blocker."""
    tasks = materialize(_with_blockers(progress))
    single_blocker_tasks = tasks.filter(
        F.col("reported").isNull()
        & (F.col("n_open") == 1)
        & (F.col("first_blocker") != F.col("id_task"))
    )
    counts = (
        single_blocker_tasks.groupBy(
            F.col("first_blocker").alias("id_task"), *OWNER_KEY
        )
        .count()
        .groupBy("id_task")
        .agg(
            F.sum("count").alias("n_unlocked"),
            F.count_if(F.col("type_task") == PRODUCT).alias("n_products"),
        )
    )
    blockers = tasks.select("id_task", "status").join(counts, "id_task")
    return rank_by_count(blockers, "n_unlocked", "unlock_rank")


def out_of_order_tasks(progress: Progress) -> DataFrame:
    """Return (task, direct prerequisite) pairs where the task is reported ahead of the other."""
    open_prerequisites = _with_blockers(progress).select(
        *TASK_ID_COLUMNS,
        F.col("id_task").alias("prerequisite"),
        F.col("status").alias("prerequisite_status"),
    )
    progressed_tasks = progress.reported.filter(
        F.col("reported").isin(DONE, READY, COMMITTED)
    )
    pairs = splittable_join(
        progress.plan.follow(materialize(open_prerequisites)),
        progressed_tasks.select("id_task", F.col("reported").alias("status")),
        ["id_task"],
    )
    both_committed = (F.col("status") == COMMITTED) & (
        F.col("prerequisite_status") == COMMITTED
    )
    return pairs.filter(~both_committed).select(
        "id_task", "status", "prerequisite", "prerequisite_status"
    )


def _with_blockers(progress: Progress) -> DataFrame:
    """Return open tasks with their ``status`` and aggregates over any open prerequisites."""
    tasks = progress.open_tasks
    counts = (
        progress.plan.follow(tasks.withColumn("blocker", F.col("id_task")))
        .groupBy("id_task")
        .agg(
            F.count("*").alias("n_open"),
            F.count_if(F.col("reported") == COMMITTED).alias("n_committed"),
            F.min("blocker").alias("first_blocker"),
        )
    )
    status = open_task_status(F.col("n_open").isNull())
    return tasks.join(counts, "id_task", "left").withColumn("status", status)
