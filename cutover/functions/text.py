"""String expressions for delimited lists, whitespace, and numbers used as ids."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.vocabulary import LIST_SEPARATOR

# Every code point with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)
_IGNORED_CHARS_PATTERN = f"[{WHITE_SPACE}_-]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace; ``trim`` would leave tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name and remove whitespace, hyphens and underscores."""
    return F.regexp_replace(F.lower(text), _IGNORED_CHARS_PATTERN, "")


def normalize_name_str(text: str) -> str:
    """Apply the same normalization as ``normalize_name`` to a Python string."""
    return re.sub(_IGNORED_CHARS_PATTERN, "", text.lower())


def join_list_cell(items: Column | str) -> Column:
    """Join an array into a delimited string."""
    return F.array_join(items, LIST_SEPARATOR)


def split_list_cell(cell: Column | str) -> Column:
    """Split a delimited string into an array, without stripping whitespace."""
    return F.split(cell, re.escape(LIST_SEPARATOR))


def explode_list_cell(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Explode a delimited string column into one row per stripped item, keeping empty items."""
    explode = F.explode_outer if keep_null else F.explode
    return df.withColumn(column, explode(split_list_cell(column))).withColumn(
        column, strip(column)
    )


def format_cell_number(number: Column) -> Column:
    """Format a spreadsheet number without scientific notation: ``12345678``, not ``1.2345678E7``.

    Returns null for NaN and infinite values.
    """
    magnitude = F.abs(number)
    magnitude_str = magnitude.cast("string")
    digits = F.regexp_replace(magnitude_str, r"\.|0*E.*", "")
    decimal_pos = F.substring_index(magnitude_str, "E", -1).try_cast("int") + 1
    unsigned = (
        F.when(
            (magnitude < 2.0**63) & (magnitude % 1 == 0),
            magnitude.try_cast("bigint").cast("string"),
        )
        .when(~magnitude_str.contains("E"), magnitude_str)
        .when(
            decimal_pos <= 0,
            F.concat(F.lit("0."), F.repeat(F.lit("0"), -decimal_pos), digits),
        )
        .when(decimal_pos >= F.length(digits), F.rpad(digits, decimal_pos, "0"))
        .otherwise(F.overlay(digits, F.lit("."), decimal_pos + 1, 0))
    )
    sign = F.when(number < 0, "-").otherwise("")
    return F.when(magnitude < float("inf"), F.concat(sign, unsigned))
