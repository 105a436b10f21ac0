"""Reporting queries: the task report, its exports, dashboard tables and the full report run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.joins import union_all
from cutover.jobs import reports, stored_plan
from cutover.operators import dashboard
from cutover.plans.progress import REPORT_COLUMNS, flatten_report
from cutover.storage.exports import write_report
from cutover.storage.workbook_export import read_workbooks
from cutover.workspace import Workspace


def task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source and product tasks with their status and prerequisites."""
    return flatten_report(Workspace(spark, data_dir).progress.report())


def run_reports(
    spark: SparkSession, data_dir: str, inspect_product: str = "12355"
) -> DataFrame:
    """Write the five graph views, the report and the dashboard; return the size of each."""
    data = Workspace(spark, data_dir)
    return reports.run_reports(
        data.progress, data.output("run_reports"), inspect_product
    )


def validate_plan_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue, template and log issues that would fail a run or distort its results."""
    data = Workspace(spark, data_dir)
    return stored_plan.validate_inputs(
        data.plan, data.updates, data.output("validate_plan_inputs")
    )


def export_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the task report as Parquet and as gzipped JSON and CSV, and read each folder back."""
    data = Workspace(spark, data_dir)
    exports_by_format = write_report(
        data.output("export_tasks"), data.progress.report(), compressed=True
    )
    return union_all(
        flatten_report(df).select(F.lit(file_format).alias("file_format"), "*")
        for file_format, df in exports_by_format.items()
    )


def export_task_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the task report as spreadsheets, and read their rows back."""
    data = Workspace(spark, data_dir)
    output = data.output("export_task_workbooks")
    reports.write_report_workbooks(
        data.progress.report(reports.MAX_IDS_PER_CELL), output
    )
    return read_workbooks(output, reports.WORKBOOKS_DIR, REPORT_COLUMNS)


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard aggregates: totals, shares per type and counts per owner."""
    data = Workspace(spark, data_dir)
    return reports.write_dashboard(data.task_statuses, data.output("dashboard_tables"))


def status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks in each status."""
    return dashboard.compute_status_totals(Workspace(spark, data_dir).task_statuses)


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of source tasks and of product tasks in each status."""
    return dashboard.compute_status_share(Workspace(spark, data_dir).task_statuses)


def status_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks by source or product name and status, in ascending order for the bar chart."""
    return dashboard.count_status_by_owner(Workspace(spark, data_dir).task_statuses)


def status_by_owner_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tasks by source or product name and status, in descending order for the polar chart."""
    return dashboard.count_status_by_owner(
        Workspace(spark, data_dir).task_statuses, descending=True
    )
