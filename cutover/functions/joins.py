"""Join and union helpers for skewed data, where one key may hold a large share of all rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from cutover.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
TILE_ROWS = 1_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def splittable_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets Spark split a hot key in ``rows`` across many tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. Grouping by the
    join key immediately before or after the join silently disables this optimisation.
    Adding a hash of the key to the join keys gives the join its own partitioning, so that
    both conditions hold. In an inner join the hot key may be on either side. The key columns
    must have the same types on both sides.
    """
    key_hash = F.xxhash64(*on)
    left_df = rows.withColumn("_digest", key_hash)
    right_df = other.withColumn("_digest", key_hash)
    return left_df.join(right_df, ["_digest", *on], how).drop("_digest")


def hint_if_small(stored: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``stored`` is at most ``max_bytes``.

    Estimating the size scans ``stored``, so it should be cheap to re-read. AQE only detects a small
    side after shuffling both sides; the hint avoids shuffling the other side. Larger DataFrames
    are returned unchanged.
    """
    size_bytes = stored.agg(estimate_size_bytes(stored)).first()[0]
    return F.broadcast(stored) if size_bytes <= max_bytes else stored


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``rows`` in bytes."""
    return F.zeroifnull(F.sum(_width(F.struct("*"), rows.schema)))


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``rows``, then apply ``hint_if_small``."""
    return hint_if_small(materialize(rows), max_bytes)


def tiled_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    key_counts_df: DataFrame,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Perform a salted many-to-many inner join that spreads a key's output across many tasks.

    A key can have few input rows and still produce a huge output, which AQE does not detect.
    ``key_counts_df`` gives the row count ``n_rows`` of ``other`` per key. Large keys are salted
    into tiles of about ``tile_rows`` rows, and each row of ``rows`` is replicated once per tile.
    """
    hot_keys_df = key_counts_df.filter(F.col("n_rows") > tile_rows)
    if hot_keys_df.isEmpty():
        return splittable_join(rows, other, on)
    tile_counts_df = broadcast_if_small(
        hot_keys_df.select(*on, F.ceil(F.col("n_rows") / tile_rows).alias("_n"))
    )
    n_tiles = F.coalesce("_n", F.lit(1))
    replicated_df = splittable_join(rows, tile_counts_df, on, "left").withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1))
    )
    salted_df = splittable_join(other, tile_counts_df, on, "left").withColumn(
        "_tile", F.pmod(F.xxhash64(*other.columns), n_tiles)
    )
    joined_df = splittable_join(
        replicated_df.drop("_n"), salted_df.drop("_n").hint("merge"), [*on, "_tile"]
    )
    return joined_df.drop("_tile")


def _width(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value within a row."""
    if isinstance(data_type, StructType):
        return sum(_width(value[field.name], field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType | MapType | VariantType):
        return _width(F.to_json(value), StringType())
    if isinstance(data_type, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(value)).cast("bigint") + 16
    return F.lit(8)
