"""Declared schemas for all inputs, and the validation applied when each input is read."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    FractionalType,
    NullType,
    TimestampType,
)

from cutover.errors import InputError
from cutover.functions.text import format_cell_number

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

# Maps each declared type to the source types that can be cast to it losslessly.
_CASTABLE_TYPES = {
    "string": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "timestamp_ntz": ("date",),
    "array<string>": tuple(f"array<{dtype}>" for dtype in (*_INTEGER_TYPES, "void")),
}


@dataclass(frozen=True)
class InputSchema:
    """The required and optional columns of an input, with their Spark types.

    ``numbers_as_text`` lists string columns that spreadsheets tend to store as numbers.
    """

    name: str
    required: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)
    numbers_as_text: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """All declared columns."""
        return {**self.required, **self.optional}

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the declared types.

        Missing optional columns are added as nulls, and extra columns are preserved.
        """
        source_types = {column.name: column.dataType for column in df.schema}
        missing = [name for name in self.required if name not in source_types]
        if missing:
            raise InputError(
                f"{self.name} lacks the required column(s) {', '.join(missing)}"
            )
        converted = {
            name: self._convert(name, source_types.get(name, NullType()))
            for name, dtype in self.columns.items()
            if name not in source_types or source_types[name].simpleString() != dtype
        }
        return df.withColumns(converted) if converted else df

    def _convert(self, name: str, source_type: DataType) -> Column:
        target_type = self.columns[name]
        if isinstance(source_type, NullType):
            return F.lit(None).cast(target_type)
        if source_type.simpleString() in _CASTABLE_TYPES.get(target_type, ()):
            return F.col(name).cast(target_type)
        if name in self.numbers_as_text and isinstance(source_type, DecimalType):
            return F.regexp_replace(
                F.col(name).cast("string"), r"(\.\d*[1-9])0+$|\.0+$", "$1"
            )
        if name in self.numbers_as_text and isinstance(source_type, FractionalType):
            return format_cell_number(F.col(name))
        if target_type == "timestamp_ntz" and isinstance(source_type, TimestampType):
            return F.expr(
                f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({name}) * INTERVAL '0.000001' SECOND"
            )
        raise InputError(
            f"{self.name}.{name} is {source_type.simpleString()}, not {target_type}"
        )


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


CATALOG = InputSchema(
    "product_catalog",
    required=_string_columns(
        "id_product", "name_product", "status_product", "source_systems"
    ),
    optional=_string_columns(
        "location", "in_external_delivery", "scrum_team", "po", "consumers"
    ),
    numbers_as_text=("id_product",),
)
TEMPLATE = InputSchema(
    "task_template",
    required={
        **_string_columns("id_task", "description", "type_task"),
        "depends_on": "array<string>",
    },
)
UPDATES = InputSchema(
    "status_updates",
    required={
        **_string_columns("task", "status"),
        "batch_seq": "bigint",
        "row_seq": "bigint",
    },
    optional={"reported_at": "timestamp_ntz"},
)
REGISTER = InputSchema(
    "register_export",
    required=_string_columns(
        "dossiernr",
        "omschrijving",
        "status",
        "bronnen",
        "locatie",
        "interne_externe_levering",
        "scrumteam",
        "po_er_scrumteam",
        "afnemers",
    ),
    numbers_as_text=("dossiernr",),
)
REQUESTS = InputSchema(
    "inspect_requests", required=_string_columns("view_kind", "vertex_name")
)
CATALOG_WORKBOOKS = InputSchema(
    "catalog_workbooks",
    required={"file_id": "bigint", "file_path": "string", "file_bytes": "binary"},
)
STATUS_WORKBOOKS = InputSchema(
    "status_workbooks",
    required={"batch_seq": "bigint", "file_path": "string", "file_bytes": "binary"},
)
TEMPLATE_FILES = InputSchema(
    "template_files",
    required={"template_id": "bigint", "file_path": "string", "file_text": "string"},
)
