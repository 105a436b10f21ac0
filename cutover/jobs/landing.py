"""Land raw input files as Parquet tables so that they are decoded only once."""

from pyspark.sql import DataFrame

from cutover.sources import template_files
from cutover.sources.workbooks import (
    CATALOG_SHEET,
    STATUS_SHEET,
    SheetLayout,
    Workbooks,
)
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize


def land_catalog_workbooks(files: DataFrame, output: Output) -> DataFrame:
    """Write ``product_catalog`` from workbooks with English or Dutch headers.

    Every row records its source file and sheet row, so that bad data can be traced to its cell.
    """
    return output.write(
        "product_catalog", decode_valid_workbooks(files, CATALOG_SHEET, output)
    )


def land_status_workbooks(files: DataFrame, output: Output) -> DataFrame:
    """Write ``status_updates``, using the file number and sheet row as each row's log position."""
    return output.write(
        "status_updates", decode_valid_workbooks(files, STATUS_SHEET, output)
    )


def land_template_files(files: DataFrame, output: Output) -> DataFrame:
    """Write ``template_steps`` from JSON templates, and quarantine the unreadable ones."""
    parsed = materialize(template_files.parse_files(files))
    output.quarantine("template_files", template_files.find_unreadable_files(parsed))
    return output.write("template_steps", template_files.steps_of(parsed))


def decode_valid_workbooks(
    files: DataFrame, layout: SheetLayout, output: Output
) -> DataFrame:
    """Decode workbooks, quarantine invalid ones with the reason, and return the decoded rows."""
    workbooks = Workbooks.decode(files, layout).materialized()
    output.quarantine(f"{layout.kind}_workbooks", workbooks.unusable())
    return workbooks.rows()
