"""Remove lines that already appear in an earlier document. Runs entirely in the JVM."""

from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.arrays import let
from cutover.functions.joins import hint_if_small, splittable_join
from cutover.llm.expressions import (
    ASCII_WHITESPACE,
    fingerprint,
    row_key,
    text_or_empty,
)
from cutover.llm.line_index import LineIndex
from cutover.storage.scratch import as_table, new_scratch_path


def dedup_lines(
    docs: DataFrame,
    index: LineIndex | None = None,
    n_batches: int = 4,
    min_chars: int = 10,
) -> DataFrame:
    """Deduplicate lines across ``docs``, returning every row plus ``n_lines`` and ``n_dropped``.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at least
    ``min_chars`` characters is owned by the smallest ``doc_id`` that contains it. The owner keeps
    every occurrence, and the line is removed from all other documents. Documents are added to
    ``index`` in ``n_batches`` id ranges, which bounds each shuffle and does not affect the result.
    Reuse the index for incremental loads: lines that are already indexed keep their owner.

    A null or empty text counts as one empty line and is left unchanged. Cost is linear in text
    length. Rows with the same id count as one document, and rows with a null id as one document
    that sorts last. Other columns pass through, but existing ``n_lines`` and ``n_dropped`` columns
    are overwritten. Empty input gives empty output.
    """
    spark = docs.sparkSession
    if index is None:
        n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        index = LineIndex(spark, new_scratch_path(spark, "line-index"), n_buckets)
    keyed = docs.select(
        F.struct("*").alias("row"), row_key("doc_id", "text").alias("row_key")
    )
    lines = as_table(_hash_lines(keyed, min_chars), "lines")
    for batch_filter in _build_id_range_filters(lines, n_batches):
        index.add(lines.filter(batch_filter))

    # Joining on a (line_hash, doc_id) struct avoids skew from common lines and is null-safe for ids.
    join_key = F.struct("line_hash", "doc_id").alias("claim")
    duplicate_lines = lines.select("*", join_key).join(
        index.owners(lines).select(join_key), "claim", "anti"
    )
    dropped_by_row = duplicate_lines.groupBy("row_key").agg(
        F.collect_set("line_no").alias("dropped")
    )
    annotated = splittable_join(
        keyed, hint_if_small(as_table(dropped_by_row, "losses")), ["row_key"], "left"
    )

    text = F.col("row.text")
    dropped = F.col("dropped")
    cleaned_row = (
        F.col("row")
        .withField(
            "text",
            F.when(dropped.isNull(), text).otherwise(_remove_lines(text, dropped)),
        )
        .withField("n_lines", F.size(_split_lines(text)).cast("bigint"))
        .withField("n_dropped", F.zeroifnull(F.array_size(dropped)).cast("bigint"))
    )
    return annotated.select(cleaned_row.alias("row")).select("row.*")


def _split_lines(text: Column | str) -> Column:
    return F.split(text_or_empty(text), "\n")


def _hash_lines(keyed: DataFrame, min_chars: int) -> DataFrame:
    line = F.btrim("line", F.lit(ASCII_WHITESPACE))
    # ``lower`` is much faster but also changes non-ASCII letters, so use it only on ASCII lines.
    key = F.when(F.octet_length(line) == F.length(line), F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        keyed.select(
            "row_key",
            F.col("row.doc_id").cast("bigint").alias("doc_id"),
            F.posexplode(_split_lines("row.text")).alias("line_no", "line"),
        )
        .filter(F.length(line) >= min_chars)
        .withColumn("key", key)
        .select("row_key", "doc_id", "line_no", fingerprint("key").alias("line_hash"))
    )


def _build_id_range_filters(lines: DataFrame, n_batches: int) -> list[Column]:
    """Return filters that split the lines into roughly equal batches by ascending ``doc_id``."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        quantiles
        and lines.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0]
    )
    if not boundaries:
        return [F.lit(True)]
    doc_id = F.col("doc_id")
    inner_ranges = [
        (doc_id > low) & (doc_id <= high)
        for low, high in pairwise(sorted(set(boundaries)))
    ]
    return [
        doc_id <= boundaries[0],
        *inner_ranges,
        (doc_id > boundaries[-1]) | doc_id.isNull(),
    ]


def _remove_lines(text: Column, dropped: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(_split_lines(text), join_remaining_lines)
