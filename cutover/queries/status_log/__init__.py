"""Status log queries: latest statuses, data quality audits, history and trends."""

from pyspark.sql import DataFrame, SparkSession

from cutover.operators import history, log_audit, sprints, trends
from cutover.workspace import Workspace


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the status log to the latest update for each task."""
    return log_audit.latest_status(Workspace(spark, data_dir).updates)


def unknown_status_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates for tasks that are not in the plan, with the most likely intended task."""
    data = Workspace(spark, data_dir)
    return log_audit.find_unknown_task_updates(data.plan, data.updates)


def status_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all status values in use; a misspelt status silently blocks dependent tasks."""
    return log_audit.audit_status_vocabulary(Workspace(spark, data_dir).updates)


def late_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks whose status comes from a late-arriving row that overwrote a newer update."""
    return log_audit.late_overrides(Workspace(spark, data_dir).updates)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history table with one version per interval of unchanged status."""
    data = Workspace(spark, data_dir)
    return data.output("status_history").write(
        "history", history.status_history(data.updates)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions per step to expose reopened and withdrawn work."""
    data = Workspace(spark, data_dir)
    return history.status_transitions(data.plan, data.updates)


def weekly_burnup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status totals, including readiness, as of the end of each week."""
    data = Workspace(spark, data_dir)
    return trends.weekly_burnup(data.plan, data.updates)


def sprint_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the commitments made, delivered and carried in per team and sprint."""
    data = Workspace(spark, data_dir)
    return sprints.sprint_delivery(data.plan, data.updates)


def stale_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tasks that have been in committed status for longer than a sprint."""
    data = Workspace(spark, data_dir)
    return sprints.stale_commitments(data.plan, data.updates)


def approx_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lead time from commitment to done for each step."""
    data = Workspace(spark, data_dir)
    return sprints.approx_lead_times(data.plan, data.updates)


def approx_active_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of updated tasks per week, over four weeks and to date."""
    return trends.estimate_active_tasks(Workspace(spark, data_dir).updates)
