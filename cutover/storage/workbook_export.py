"""Export a table of any size as a directory of ``.xlsx`` workbooks, written by the executors."""

import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cutover.functions.ordering import add_row_number
from cutover.functions.workers import register_pickle_by_value
from cutover.sources.folders import scan_folder
from cutover.sources.listing import make_arrow_resolver
from cutover.sources.workbooks import SheetLayout, decode_batches
from cutover.sources.xlsx import (
    MAX_CELL_LENGTH,
    MAX_SHEET_ROWS,
    is_unmodified_export,
    read_sheet_batches,
    read_first_sheet,
    write_sheet_batches,
)
from cutover.storage import files
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize

register_pickle_by_value(__name__)

MAX_ROWS_PER_WORKBOOK = MAX_SHEET_ROWS - 1
# Split text-heavy tables further to keep each sheet well below the 2 GiB non-ZIP64 entry limit.
TEXT_BYTES_PER_WORKBOOK = 128 * 2**20
# Do not split a table below this size just to increase parallelism.
MIN_ROWS_PER_WORKBOOK = 10_000


def write_workbooks(
    output: Output,
    name: str,
    df: DataFrame,
    order_by: Sequence[str],
    max_rows: int = MAX_ROWS_PER_WORKBOOK,
) -> int:
    """Write ``df``, sorted by the unique key ``order_by``, and return the number of workbooks.

    Each workbook has a header row and at most ``max_rows`` data rows. Values are written as text,
    truncated to the maximum cell length. A complete export has a ``_SUCCESS`` file, and a rerun
    replaces all files from the previous export.
    """
    spark, columns = output.spark, df.columns
    cells = {f"cell_{i}": _to_cell_text(name) for i, name in enumerate(columns)}
    df = materialize(
        df.select(*order_by, *(cell.alias(name) for name, cell in cells.items()))
    )
    row_bytes = sum(F.zeroifnull(F.octet_length(name)) + 1 for name in cells)
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    n_workbooks = max(
        math.ceil(n_rows / min(max_rows, MAX_ROWS_PER_WORKBOOK)),
        math.ceil((n_bytes or 1) / TEXT_BYTES_PER_WORKBOOK),
        min(n_rows // MIN_ROWS_PER_WORKBOOK, spark.sparkContext.defaultParallelism),
    )
    rows_per_workbook = math.ceil(n_rows / n_workbooks) or 1
    body_df = add_row_number(df, [], order_by, "row_no").select(
        F.expr(f"(row_no - 1) DIV {rows_per_workbook}").alias("workbook_no"),
        "row_no",
        *cells,
    )
    headers_df = spark.range(n_workbooks).select("id", F.lit(0), *map(F.lit, columns))
    sheets_df = (
        body_df.union(headers_df)
        .repartitionById(n_workbooks, F.col("workbook_no").cast("int"))
        .sortWithinPartitions("workbook_no", "row_no")
    )

    def write(folder: str) -> None:
        write_partition = partial(_write_partition, files.qualify_path(spark, folder))
        sheets_df.mapInArrow(write_partition, "file_path string").count()
        files.create_marker(spark, f"{folder}/_SUCCESS")

    output.publish(name, write)
    return n_workbooks


def read_workbooks(output: Output, name: str, columns: Sequence[str]) -> DataFrame:
    """Read the rows exported by ``write_workbooks``. Empty cells are read as null."""
    layout = SheetLayout(name, "file_no", tuple(columns), tuple(columns))
    files_df = scan_folder(output.spark, output.path(name), "part-*.xlsx")
    schema = StructType([StructField(column, StringType()) for column in columns])
    workbooks_df = files_df.select(F.lit(0).alias(layout.file_key), "*")
    return workbooks_df.mapInArrow(partial(_read_partition, layout), schema)


def _to_cell_text(column: str) -> Column:
    """Cast a column to string and truncate it to the maximum cell length.

    Byte length is much cheaper to compute than character length, so it is checked first.
    """
    text = F.col(column).cast("string")
    truncated = F.left(text, F.lit(MAX_CELL_LENGTH))
    return F.when(F.octet_length(text) > MAX_CELL_LENGTH, truncated).otherwise(text)


def _read_partition(
    layout: SheetLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode workbooks, using the slower generic reader for any re-saved by a spreadsheet app."""
    column_names = list(layout.columns)
    for file_row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        content = file_row.column(2)[0].as_py()
        if not content or not is_unmodified_export(content):
            for records in decode_batches(layout, [file_row]):
                yield records.filter(records["verdict"].is_null()).select(column_names)
            continue
        _, header = next(read_first_sheet(content), (1, {}))
        column_indexes = {
            name: column_no - 1
            for column_no, name in sorted(header.items(), reverse=True)
        }
        if column_indexes.keys() >= set(column_names):
            rows_to_skip = 1
            for sheet_batch in read_sheet_batches(content, max(header)):
                if len(sheet_batch[0]):
                    columns = [
                        sheet_batch[column_indexes[name]] for name in column_names
                    ]
                    yield pa.record_batch(columns, column_names).slice(rows_to_skip)
                    rows_to_skip = 0


def _write_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each workbook to a temporary file and then rename it, so task retries are safe."""
    file_system, root = make_arrow_resolver()(folder)
    file_system.create_dir(root)
    workbook_batches = (
        (
            workbook_no,
            batch.filter(pc.equal(batch["workbook_no"], workbook_no)).columns[2:],
        )
        for batch in batches
        for workbook_no in batch["workbook_no"].unique().to_pylist()
    )
    for workbook_no, sheet_batches in groupby(workbook_batches, key=itemgetter(0)):
        temp_path = f"{root}/.part-{uuid.uuid4().hex}"
        path = f"{root}/part-{workbook_no:06d}.xlsx"
        with file_system.open_output_stream(temp_path) as stream:
            write_sheet_batches(stream, map(itemgetter(1), sheet_batches))
        file_system.move(temp_path, path)
        yield pa.record_batch({"file_path": [path]})
