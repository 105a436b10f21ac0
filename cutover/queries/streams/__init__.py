"""Streaming jobs, backfilled by replaying full tables in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from cutover.plans.plan import Plan
from cutover.session import run_concurrently
from cutover.sources.schemas import CATALOG, STATUS_WORKBOOKS, UPDATES, InputSchema
from cutover.storage.outputs import Output
from cutover.streaming import catalog, statuses
from cutover.streaming.feeds import replay_as_stream
from cutover.workspace import Workspace


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each task's latest reported status as updates arrive."""
    data = Workspace(spark, data_dir)
    stream_args = _replay_table(data, UPDATES, data.output("stream_latest_status"))
    return statuses.latest_status(*stream_args).result()


def stream_task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the task report, marking tasks ready or reverting them as updates arrive."""
    data = Workspace(spark, data_dir)
    report = statuses.task_report(
        *_load_plan_and_update_stream(data, data.output("stream_task_report"))
    ).result()
    return report.select("id_task", "type_task", "worked_on", "related_to", "status")


def stream_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the dashboard's status shares per task type after each micro-batch."""
    data = Workspace(spark, data_dir)
    stream_args = _load_plan_and_update_stream(
        data, data.output("stream_status_shares")
    )
    return statuses.status_shares(*stream_args).result()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates per day and status, handling late-arriving rows and duplicate files."""
    data = Workspace(spark, data_dir)
    stream_args = _replay_table(data, UPDATES, data.output("stream_daily_activity"))
    return statuses.daily_activity(*stream_args).result()


def stream_status_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each task's latest reported status as status spreadsheets arrive."""
    data = Workspace(spark, data_dir)
    stream_args = _replay_table(
        data, STATUS_WORKBOOKS, data.output("stream_status_workbooks")
    )
    return statuses.workbook_statuses(*stream_args).result()


def stream_catalog_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tasks of new products and sources exactly once as catalogue rows arrive."""
    data = Workspace(spark, data_dir)
    stream_args = _replay_table(data, CATALOG, data.output("stream_catalog_tasks"))
    return catalog.catalog_tasks(data.template, *stream_args).result()


def _replay_table(
    data: Workspace, schema: InputSchema, output: Output
) -> tuple[DataFrame, Output]:
    return replay_as_stream(data.table(schema), schema, output.path("arrivals")), output


def _load_plan_and_update_stream(
    data: Workspace, output: Output
) -> tuple[Plan, DataFrame, Output]:
    plan, stream_args = run_concurrently(
        data.spark,
        lambda: data.plan.materialized,
        lambda: _replay_table(data, UPDATES, output),
    )
    return plan, *stream_args
