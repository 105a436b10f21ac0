"""Row numbers, ranks and lag/lead values for groups too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cutover.functions.joins import broadcast_if_small, splittable_join
from cutover.storage.scratch import materialize


def rank_by_count(rows: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``: 1 plus the number of rows with a greater ``count_col``.

    Only the distinct counts are sorted and broadcast. Counts that sum to N have fewer
    than sqrt(2N) + 1 distinct values, which is 1.4 million for a trillion.
    """
    rows = materialize(rows)
    histogram = rows.groupBy(count_col).agg(F.count("*").alias("_n"))
    ranks = histogram.select(
        count_col,
        (_exclusive_running_sum(Window.orderBy(F.desc(count_col))) + 1).alias(
            output_col
        ),
    )
    return rows.join(F.broadcast(ranks), count_col).select(*rows.columns, output_col)


def add_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the 1-based row number within ``group``. ``order`` must have no ties.

    Rows are sorted globally and numbered within each range partition. Only the partition
    sizes pass through a window, to compute the offsets.
    """
    partitioned = materialize(
        rows.orderBy(*group, *order).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = partitioned.groupBy(*group, "_slice").agg(
        F.count("*").alias("_n"), F.min("_index").alias("_first")
    )
    n_preceding = _exclusive_running_sum(Window.partitionBy(*group).orderBy("_slice"))
    offsets = partition_sizes.select(
        *group, "_slice", (n_preceding - F.col("_first") + 1).alias("_shift")
    )
    return splittable_join(
        partitioned, broadcast_if_small(offsets), [*group, "_slice"]
    ).select(*rows.columns, (F.col("_index") + F.col("_shift")).alias(output_col))


def in_sequence(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Add row number, group size and lag/lead columns. Each group must fit in one Spark task.

    Adds ``row_no``, the group's ``n_rows``, and the structs ``previous`` and ``next`` with
    the ``carried`` columns of the adjacent rows, null at the group boundaries.
    """
    ordered_window = Window.partitionBy(*group).orderBy(*order)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "row_no": F.row_number().over(ordered_window).cast("bigint"),
            "previous": F.lag(F.struct(*carried)).over(ordered_window),
            "next": F.lead(F.struct(*carried)).over(ordered_window),
            "n_rows": F.count("*").over(group_window),
        }
    )


def in_sliced_sequence(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Add the same columns as ``in_sequence``, for groups of any size.

    Each group is split into range partitions that are windowed independently. One summary row
    per group and partition then supplies the row offset and the lag/lead values at its boundaries.
    """
    partition_key = [*group, "_slice"]
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_partitioned = rows.repartitionByRange(n_partitions, *group, *order)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", F.spark_partition_id())
    )
    summaries = partitioned.groupBy(*partition_key).agg(
        F.count("*").alias("_n"),
        F.min_by(F.struct(*carried), F.struct(*order)).alias("_first"),
        F.max_by(F.struct(*carried), F.struct(*order)).alias("_last"),
    )
    group_window = Window.partitionBy(*group)
    ordered_window = group_window.orderBy("_slice")
    boundary = F.struct(
        _exclusive_running_sum(ordered_window).alias("n_before"),
        F.sum("_n").over(group_window).alias("n_rows"),
        F.lag("_last").over(ordered_window).alias("previous"),
        F.lead("_first").over(ordered_window).alias("next"),
    )
    boundaries = summaries.select(*partition_key, boundary.alias("_seam"))
    sequenced = in_sequence(
        partitioned.repartitionById(n_partitions, "_slice"),
        partition_key,
        order,
        carried,
    )
    adjusted_columns = {
        "row_no": F.col("row_no") + F.col("_seam.n_before"),
        "previous": F.coalesce("previous", "_seam.previous"),
        "next": F.coalesce("next", "_seam.next"),
        "n_rows": F.col("_seam.n_rows"),
    }
    with_boundaries = splittable_join(sequenced, boundaries, partition_key)
    return (
        with_boundaries.withColumns(adjusted_columns)
        .select(sequenced.columns)
        .drop("_slice")
    )


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return F.sum("_n").over(window) - F.col("_n")
