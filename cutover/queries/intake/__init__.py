"""Ingestion queries for spreadsheets and register exports."""

from pyspark.sql import DataFrame, SparkSession

from cutover.jobs import landing, reports
from cutover.plans.progress import flatten_report
from cutover.sources.schemas import CATALOG_WORKBOOKS, STATUS_WORKBOOKS
from cutover.sources.workbooks import CATALOG_SHEET, STATUS_SHEET, Workbooks
from cutover.workspace import Workspace


def read_catalog_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalogue spreadsheets, with English or Dutch headers, into a single table."""
    data = Workspace(spark, data_dir)
    output = data.output("read_catalog_workbooks")
    return landing.land_catalog_workbooks(data.table(CATALOG_WORKBOOKS), output).drop(
        "file_path"
    )


def read_status_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest status spreadsheets into a single log, preserving file and row order."""
    data = Workspace(spark, data_dir)
    output = data.output("read_status_workbooks")
    return landing.land_status_workbooks(data.table(STATUS_WORKBOOKS), output).drop(
        "file_path"
    )


def workbook_intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input spreadsheet can be loaded, along with its row count."""
    data = Workspace(spark, data_dir)
    catalogs = Workbooks.decode(data.table(CATALOG_WORKBOOKS), CATALOG_SHEET)
    statuses = Workbooks.decode(data.table(STATUS_WORKBOOKS), STATUS_SHEET)
    return catalogs.audit().union(statuses.audit()).drop("reason")


def workbook_task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the task report from catalogue and status spreadsheets and write it as spreadsheets."""
    data = Workspace(spark, data_dir)
    files = data.table(CATALOG_WORKBOOKS), data.table(STATUS_WORKBOOKS)
    output = data.output("workbook_task_report")
    return flatten_report(reports.run_workbook_report(*files, data.template, output))


def normalize_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the register's Dutch export to the catalogue schema, with string ids."""
    return Workspace(spark, data_dir).register
