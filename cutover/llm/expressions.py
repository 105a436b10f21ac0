"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as zero."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def fingerprint(*values: Column | str) -> Column:
    """Return a 128-bit hash of the values. A 64-bit hash would collide across billions of rows."""
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hex_hashes))


def row_key(*columns: Column | str) -> Column:
    """Return a hash key for joining results back to rows, even if ids are duplicated or null."""
    return fingerprint(
        *(part for column in columns for part in (F.isnull(column), column))
    )
