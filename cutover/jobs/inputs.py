"""Read a run's catalog, template and status updates from any supported location and format."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cutover.errors import InputError
from cutover.functions.constants import create_literal_df
from cutover.functions.joins import union_all
from cutover.jobs import landing
from cutover.plans.plan import Plan
from cutover.plans.progress import Progress
from cutover.plans.template import Template
from cutover.sources import folders, template_files
from cutover.sources.schemas import CATALOG, TEMPLATE, UPDATES
from cutover.sources.tables import read_table, require_path
from cutover.sources.workbooks import CATALOG_SHEET, STATUS_SHEET
from cutover.storage.outputs import Output

WORKBOOK_GLOB = "/*.xlsx"


@dataclass(frozen=True)
class InputPaths:
    """Paths to the inputs of a run.

    ``catalog`` and each of ``statuses`` is a table (Parquet, ``.csv`` or ``.orc``), an ``.xlsx``
    file, or ``<folder>/*.xlsx`` for all workbooks under a folder, ordered by the last number in
    the file name and then by path. Later status workbooks override earlier ones.
    ``template`` is a table or a ``.json`` file.
    """

    catalog: str
    template: str
    statuses: Sequence[str] = ()


def read_progress(input_paths: InputPaths, output: Output) -> Progress:
    """Read all inputs, failing before any write if an input or a table column is missing.

    As a side effect, workbooks are landed as tables in ``output``.
    """
    spark = output.spark
    for path in (input_paths.catalog, input_paths.template, *input_paths.statuses):
        require_path(spark, path.removesuffix(WORKBOOK_GLOB), "input")
    if input_paths.template.endswith(".json"):
        template = template_files.read_template(spark, input_paths.template)
    else:
        template = Template.from_table(
            read_table(spark, input_paths.template, TEMPLATE)
        )

    catalog_files = _read_workbook_files(
        spark, [input_paths.catalog], CATALOG_SHEET.file_key
    )
    status_files = _read_workbook_files(
        spark, input_paths.statuses, STATUS_SHEET.file_key
    )
    status_table_paths = input_paths.statuses if status_files is None else ()
    updates = [read_table(spark, path, UPDATES) for path in status_table_paths]
    if catalog_files is None:
        catalog = read_table(spark, input_paths.catalog, CATALOG)
    else:
        catalog = landing.land_catalog_workbooks(catalog_files, output / "landed")
        if catalog.isEmpty():
            raise InputError(
                f"{input_paths.catalog} holds no usable catalogue workbook"
            )
    if status_files is not None:
        updates = [landing.land_status_workbooks(status_files, output / "landed")]
    empty_updates = create_literal_df(spark, [], **UPDATES.columns)
    return Progress(Plan(catalog, template), union_all(updates or [empty_updates]))


def _read_workbook_files(
    spark: SparkSession, paths: Sequence[str], number: str
) -> DataFrame | None:
    """Read the workbook files at ``paths``, or return None if the paths are tables."""
    if not any(path.endswith(".xlsx") for path in paths):
        return None
    if len(paths) == 1 and paths[0].endswith(WORKBOOK_GLOB):
        folder = paths[0].removesuffix(WORKBOOK_GLOB)
        return folders.files_in_folder(spark, folder, "*.xlsx", number)
    if not all(
        path.endswith(".xlsx") and not path.endswith(WORKBOOK_GLOB) for path in paths
    ):
        raise InputError(
            "statuses must be tables, or listed workbooks, or one folder of workbooks"
        )
    return folders.read_listed_files(spark, paths, number)
