"""Read tabular inputs stored as Parquet, ORC or CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.errors import InputError
from cutover.sources.schemas import InputSchema
from cutover.storage import files
from cutover.storage.formats import read_options


def read_table(spark: SparkSession, path: str, schema: InputSchema) -> DataFrame:
    """Read a file or folder and conform it to ``schema``.

    Paths ending in ``.csv`` or ``.orc`` are read in that format, and all others as Parquet.
    """
    require_path(spark, path, schema.name)
    escaped_path = files.literal(path)
    suffix = path.rstrip("/").rpartition(".")[2]
    if suffix == "csv":
        df = spark.read.options(**read_options("csv")).csv(escaped_path)
        target_types = {
            name: dtype for name, dtype in schema.columns.items() if name in df.columns
        }
        df = df.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in target_types.items()}
        )
    else:
        df = (
            spark.read.orc(escaped_path)
            if suffix == "orc"
            else spark.read.parquet(escaped_path)
        )
    return schema.conform(df)


def require_path(spark: SparkSession, path: str, input_name: str) -> None:
    """Raise an ``InputError`` naming the input if ``path`` does not exist."""
    if not files.exists(spark, path):
        raise InputError(f"{input_name} not found at {path}")
