"""Literals and small lookup tables known before a job starts, such as a template's steps."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.joins import splittable_join

# Spark searches a literal map linearly, so larger tables are joined instead.
MAX_INLINE_ROWS = 2_000


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal of the given Spark type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], **fields: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without starting a Python worker."""
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    records_array = typed_literal(records, f"array<{_struct_type(fields)}>")
    return spark.range(1, numPartitions=1).select(F.inline(records_array))


def look_up(
    key: Column, table: Mapping[str, Any], value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return F.try_element_at(typed_literal(table, f"map<string, {value_type}>"), key)


def explode_lookup(
    rows: DataFrame, key: Column, table: Mapping[str, Sequence[tuple]], **fields: str
) -> DataFrame:
    """Repeat each row for every entry of ``table[key]``, adding the entry as columns.

    ``fields`` gives the names and types of those columns. This is an inner join with ``table``.
    Tables of up to ``MAX_INLINE_ROWS`` entries are inlined, avoiding a shuffle or broadcast.
    """
    if sum(map(len, table.values())) > MAX_INLINE_ROWS:
        lookup_rows = [
            (name, *entry) for name, entries in table.items() for entry in entries
        ]
        lookup_df = rows.sparkSession.createDataFrame(
            lookup_rows, _struct_type({"_key": "string", **fields})
        )
        return splittable_join(rows.withColumn("_key", key), lookup_df, ["_key"]).drop(
            "_key"
        )
    records_by_key = {
        name: [dict(zip(fields, entry, strict=True)) for entry in entries]
        for name, entries in table.items()
        if entries
    }
    return rows.select(
        "*", F.inline(look_up(key, records_by_key, f"array<{_struct_type(fields)}>"))
    )


def _struct_type(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
        + ">"
    )
