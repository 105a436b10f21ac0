"""Read whole files as rows of a sequence number, ``file_path`` and ``file_bytes``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.ordering import add_row_number
from cutover.sources.listing import list_folder, list_paths, with_content
from cutover.sources.tables import require_path
from cutover.storage import files


def file_number(path: Column | str) -> Column:
    """Extract the last number in a file name, or -1. Files are ordered by this, then by path."""
    digits = F.regexp_extract(path, r"(\d+)[^\d/]*$", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(-1))


def with_file_rank(listing: DataFrame, number: str) -> DataFrame:
    """Add each listed file's 1-based rank as the column named by ``number``."""
    return add_row_number(listing, [], [file_number("path"), "path"], number)


def scan_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read ``(path, content)`` of non-empty files under ``folder`` with the ``binaryFile`` reader."""
    require_path(spark, folder, "folder")
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    return reader.load(files.literal(folder), "binaryFile").select("path", "content")


def files_in_folder(
    spark: SparkSession, folder: str, pattern: str, number: str
) -> DataFrame:
    """Read files under ``folder`` that match ``pattern``, numbered from 1 in ``file_number`` order."""
    files_df = with_content(with_file_rank(list_folder(spark, folder, pattern), number))
    return files_df.select(number, "path", "content").toDF(
        number, "file_path", "file_bytes"
    )


def read_listed_files(
    spark: SparkSession, paths: Sequence[str], number: str
) -> DataFrame:
    """Read the given files, numbered from 1 in input order; missing files have null bytes."""
    files_df = with_content(list_paths(spark, paths))
    return files_df.select("place", "as_given", "content").toDF(
        number, "file_path", "file_bytes"
    )
