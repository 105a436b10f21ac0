"""Custom fields of template steps: any field the plan does not use, such as estimates.

JSON files are parsed on the executors. Spark's parser would reject duplicate keys and round long
numbers, so a Python UDF first re-serializes each step's fields to fit a VARIANT losslessly.
"""

import json
from collections.abc import Iterator
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

CUSTOM_FIELDS = "custom_fields"
# Task fields defined by the plan. Any other field of a step is a custom field.
PLAN_FIELDS = (
    "id_task",
    "description",
    "type_task",
    "depends_on",
    "name",
    "type",
    "worked_on",
    "related_to",
)

_MAX_DECIMAL_DIGITS = 38
_STEP_FIELDS_SCHEMA = (
    "array<struct<json: string, leaves: array<struct<field: string, value: string>>>>"
)


def has_custom_fields(file_text: Column | str) -> Column:
    """Return whether any step of a JSON template has a custom field."""
    names = F.flatten(
        F.transform(F.from_json(file_text, "array<map<string, string>>"), F.map_keys)
    )
    return F.exists(names, lambda name: ~name.isin(*PLAN_FIELDS))


def steps_with_fields(parsed_df: DataFrame) -> DataFrame:
    """Explode ``parse_files`` output into steps with ``CUSTOM_FIELDS`` and ``leaves`` columns.

    The custom fields are a VARIANT object, or null if there are none. Duplicate keys resolve to the
    last value, and a number that fits neither a decimal nor a double is stored as a string. Each
    leaf has its JSON Pointer in ``field`` and its string representation in ``value``.
    """
    valid_text = F.when(F.isnotnull("steps"), F.col("file_text"))
    fields_json = F.udf(_serialize_custom_fields, "string", useArrow=True)(valid_text)
    zipped = F.arrays_zip("steps", F.from_json(fields_json, _STEP_FIELDS_SCHEMA))
    return parsed_df.select(F.inline(zipped).alias("step", "own")).select(
        "step.*", F.parse_json("own.json").alias(CUSTOM_FIELDS), "own.leaves"
    )


def extract_custom_fields(steps_df: DataFrame) -> DataFrame | None:
    """Return ``(step, CUSTOM_FIELDS)`` rows, or None if the table has no extra columns.

    Uses the ``CUSTOM_FIELDS`` VARIANT column if present, or builds it from the extra columns.
    """
    extra_columns = steps_df.drop(*PLAN_FIELDS).columns
    if not extra_columns:
        return None
    if (CUSTOM_FIELDS, "variant") in steps_df.dtypes:
        fields = F.col(CUSTOM_FIELDS)
    else:
        values = F.struct(*(f"`{name.replace('`', '``')}`" for name in extra_columns))
        fields = F.parse_json(F.nullif(F.to_json(values), F.lit("{}")))
    return steps_df.select(F.col("id_task").alias("step"), fields.alias(CUSTOM_FIELDS))


def _serialize_custom_fields(file_text: str | None) -> str | None:
    def serialize_step(step: dict) -> dict:
        fields = {
            name: value for name, value in step.items() if name not in PLAN_FIELDS
        }
        return (
            {"json": _to_json(fields), "leaves": list(_iter_leaves(fields))}
            if fields
            else {}
        )

    decimal_parsers = {
        "parse_float": Decimal,
        "parse_int": lambda digits: Decimal(digits) or Decimal(0),
    }
    return file_text and json.dumps(
        list(map(serialize_step, json.loads(file_text, **decimal_parsers)))
    )


def _iter_leaves(value: object, pointer: str = "") -> Iterator[dict]:
    if value and isinstance(value, dict | list):
        for name, member in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            escaped = str(name).replace("~", "~0").replace("/", "~1")
            yield from _iter_leaves(member, f"{pointer}/{escaped}")
    else:
        text = str(value) if isinstance(value, str | Decimal) else json.dumps(value)
        yield {"field": pointer, "value": None if value is None else text}


def _to_json(value: object) -> str:
    if isinstance(value, dict):
        members = (
            f"{json.dumps(name)}:{_to_json(member)}" for name, member in value.items()
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_to_json, value)) + "]"
    if not isinstance(value, Decimal):
        return json.dumps(value)
    if (
        max(value.adjusted() + 1, 0) + max(-value.as_tuple().exponent, 0)
        <= _MAX_DECIMAL_DIGITS
    ):
        return f"{value:f}"
    return str(value) if Decimal(repr(float(value))) == value else f'"{value}"'
