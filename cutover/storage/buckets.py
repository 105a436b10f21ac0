"""Bucketed Parquet datasets that Spark can join and aggregate on the bucket key without a shuffle.

Spark only tracks bucketing in its catalog, so a folder is registered as an external table just
long enough to write or open it. Dropping an external table does not delete its files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cutover.storage import files
from cutover.storage.scratch import COMPACT_CODEC, new_scratch_path

# Sorting this many rows takes a few hundred megabytes at most, which avoids spilling.
MAX_BUCKET_ROWS = 1_000_000


def compute_bucket_count(n_rows: int, min_buckets: int) -> int:
    """Return ``min_buckets``, doubled until buckets average at most ``MAX_BUCKET_ROWS`` rows."""
    while n_rows > min_buckets * MAX_BUCKET_ROWS:
        min_buckets *= 2
    return min_buckets


def compute_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Size a shuffle with ``compute_bucket_count``, using the session setting as the minimum."""
    return compute_bucket_count(
        n_rows, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def supports_bucketing(path: str) -> bool:
    """Return whether ``path`` is free of glob characters, which the catalog would expand."""
    return files.literal(path) == path


def write_bucketed(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    n_buckets: int,
    folders: Sequence[str] = (),
) -> None:
    """Write ``df`` to a new folder, bucketed on ``by`` and partitioned by the ``folders`` columns.

    Each task writes one file for every bucket it has rows for.
    """
    writer = df.write.partitionBy(*folders).bucketBy(n_buckets, *by).sortBy(*by)
    location = files.qualify_path(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=location, compression=COMPACT_CODEC
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, by: Sequence[str], n_buckets: int
) -> DataFrame:
    """Read a folder written by ``write_bucketed`` as a bucketed table."""
    location = files.qualify_path(spark, path).replace("'", r"\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (recursiveFileLookup true)"
            f" CLUSTERED BY ({', '.join(by)}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def materialize_bucketed(
    df: DataFrame, label: str, by: Sequence[str], n_buckets: int
) -> DataFrame:
    """Materialize ``df`` as a scratch table bucketed on ``by``, a join key that must not be skewed."""
    spark = df.sparkSession
    repartitioned_df = df.repartition(n_buckets, *by)
    path = new_scratch_path(spark, label)
    if not supports_bucketing(path):
        return repartitioned_df.checkpoint()
    write_bucketed(repartitioned_df, path, by, n_buckets)
    return read_bucketed(spark, path, df.schema.toNullable().toDDL(), by, n_buckets)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"cutover_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
