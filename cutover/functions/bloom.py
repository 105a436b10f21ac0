"""Bloom filters built and applied with native Spark expressions to avoid shuffling large tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import (
    MAX_BROADCAST_BYTES,
    splittable_join,
    estimate_size_bytes,
    union_all,
)
from cutover.storage.scratch import materialize

# A filter has at most 2**21 words. At 32 bytes per row, that matches the 64 MiB broadcast limit.
WORD_BITS = 21

_BITS_PER_KEY = 5


def bloom_filter_rows(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], word_bits: int = WORD_BITS
) -> DataFrame:
    """Return the rows of ``df`` whose join key ``on`` is in ``keys_df``, plus some false positives.

    Each key sets five bits in one 64-bit word, and only non-empty words are broadcast, so ``df``
    is never shuffled. The false positive rate is about 1 in 60,000 for one million keys and
    1 in 130 for ten million. The key columns must have the same types on both sides.
    """
    return split_by_bloom_filter(df, keys_df, on, word_bits)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], word_bits: int = WORD_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches (see ``bloom_filter_rows``) and definite non-matches.

    Rows with the same key always end up in the same DataFrame.
    """
    key_hash = F.xxhash64(*on)
    word_idx = F.pmod(key_hash, F.lit(2**word_bits))
    bit_positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * i) % 64 for i in range(_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    filter_df = keys_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_idx == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    filter_df = F.broadcast(filter_df)
    return df.join(filter_df, might_contain, "semi"), df.join(
        filter_df, might_contain, "anti"
    )


def sparse_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join for when few rows of ``left_df`` match; at most the possible matches are shuffled."""
    right_df = materialize(right_df)
    if right_df.agg(estimate_size_bytes(right_df)).first()[0] <= max_bytes:
        return left_df.join(F.broadcast(right_df), list(on), "left")
    candidates_df, unmatched_df = split_by_bloom_filter(left_df, right_df, on)
    return union_all(
        [splittable_join(candidates_df, right_df, on, "left"), unmatched_df]
    )


def bloom_anti_join(
    df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of ``df`` whose key is not in ``existing_df``.

    ``existing_df`` is pre-filtered with a Bloom filter, so the shuffle scales with ``df``.
    """
    return df.join(bloom_filter_rows(existing_df.select(*on), df, on), list(on), "anti")
