"""Planning queries: ready tasks, blockers, schedules and progress rollups."""

from pyspark.sql import DataFrame, SparkSession

from cutover.operators import blockers, chains, lineage, rollups, schedule
from cutover.workspace import Workspace


def ready_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks that can start now, with their team and number of dependent tasks."""
    return blockers.find_ready_tasks(Workspace(spark, data_dir).progress)


def task_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open prerequisites that block each open task."""
    return blockers.find_task_blockers(Workspace(spark, data_dir).progress)


def unlock_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank open tasks by the number of tasks their completion would immediately unblock."""
    return blockers.unlock_ranking(Workspace(spark, data_dir).progress)


def out_of_order_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks whose reported status is further along than a prerequisite allows."""
    return blockers.out_of_order_tasks(Workspace(spark, data_dir).progress)


def task_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the remaining tasks into waves whose tasks can run in parallel."""
    return chains.task_waves(Workspace(spark, data_dir).progress)


def sprint_schedule(
    spark: SparkSession, data_dir: str, capacity: int = schedule.TEAM_CAPACITY
) -> DataFrame:
    """Assign each open task to a sprint, after its prerequisites and within its team's capacity."""
    return schedule.build_sprint_schedule(Workspace(spark, data_dir).progress, capacity)


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest chain of open tasks upstream of each unfinished product."""
    return chains.find_critical_paths(Workspace(spark, data_dir).progress)


def root_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open tasks that have to be started first for each unfinished product."""
    return chains.find_root_blockers(Workspace(spark, data_dir).progress)


def product_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's progress, including the tasks of its sources."""
    return lineage.compute_product_progress(Workspace(spark, data_dir).progress)


def source_release_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all of a source's products have migrated, so its legacy feed can be retired."""
    return rollups.check_source_release(Workspace(spark, data_dir).progress)


def portfolio_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product progress by team, product owner, location and delivery type."""
    return rollups.compute_portfolio_progress(Workspace(spark, data_dir).progress)


def consumer_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each consumer's products, and their sources, that have not migrated yet."""
    return rollups.consumer_impact(Workspace(spark, data_dir).progress)


def step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks by template step and status to expose bottlenecks."""
    return rollups.compute_step_funnel(Workspace(spark, data_dir).progress)
