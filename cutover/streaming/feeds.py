"""Streaming sources that read from landing directories or replay an existing table."""

import math

from pyspark.sql import DataFrame, SparkSession

from cutover.sources.schemas import InputSchema
from cutover.storage import files
from cutover.storage.scratch import COMPACT_CODEC, materialize
from cutover.streaming.watching import FolderStream

REPLAY_INCREMENTS = 3
WORKBOOK_GLOB = "*.xlsx"

# By default Spark ignores files over a week older than the newest, which could skip moved files.
_FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}


def read_table_stream(
    spark: SparkSession,
    folder: str,
    schema: InputSchema,
    files_per_increment: int = 1_000,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_increment, **_FILE_SOURCE_OPTIONS
    )
    return reader.load(files.literal(folder), "parquet", schema.ddl)


def read_status_workbook_stream(
    spark: SparkSession, folder: str, files_per_increment: int = 1_000
) -> FolderStream:
    """Stream the ``.xlsx`` files that arrive in ``folder`` as ``status_workbooks`` rows."""
    return FolderStream(spark, folder, WORKBOOK_GLOB, files_per_increment)


def replay_as_stream(
    table: DataFrame,
    schema: InputSchema,
    folder: str,
    n_batches: int = REPLAY_INCREMENTS,
) -> DataFrame:
    """Replay a table as a stream, to backfill a streaming job or let it catch up.

    Rows are staged unchanged in ``folder``. Later calls append only the new rows, regardless of
    their position in the table, so a restarted job receives each row exactly once.
    """
    spark = table.sparkSession
    df = schema.conform(table).select(*schema.columns)
    n_staged_files = len(files.glob_paths(spark, folder, "*.parquet"))
    if n_staged_files:
        staged_df = spark.read.schema(schema.ddl).parquet(files.literal(folder))
        df = materialize(df.exceptAll(staged_df))
    if n_rows := df.count():
        rows_per_file = math.ceil(n_rows / (2 * n_batches))
        writer = df.write.options(
            maxRecordsPerFile=rows_per_file, compression=COMPACT_CODEC
        )
        writer.parquet(folder, mode="append")
    files.create_folder(spark, folder)
    n_files = len(files.glob_paths(spark, folder, "*.parquet"))
    return read_table_stream(spark, folder, schema, math.ceil(n_files / n_batches) or 1)
