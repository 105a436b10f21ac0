"""Read templates stored as JSON arrays with one object per step."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.errors import InputError
from cutover.plans.template import Template
from cutover.sources.folders import files_in_folder, read_listed_files
from cutover.sources.schemas import TEMPLATE_FILES
from cutover.sources.step_fields import CUSTOM_FIELDS, steps_with_fields
from cutover.sources.tables import require_path
from cutover.storage.scratch import materialize

_TEXT_FIELDS = ("id_task", "description", "type_task")
_STEP_SCHEMA = "struct<id_task: variant, description: variant, type_task: variant, depends_on: variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches null, string and integer variants. Integers wider than 64 bits are parsed as decimals.
_TEXT_OR_INTEGER = r"^(VOID|STRING|BIGINT|DECIMAL\((19|[23]\d),0\))$"


def template_files_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.json`` files under a folder as a ``template_files`` table."""
    return _decode_file_text(files_in_folder(spark, folder, "*.json", "template_id"))


def read_template(spark: SparkSession, path: str) -> Template:
    """Read a template from a JSON file."""
    return Template.from_table(read_steps(spark, path))


def read_steps(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON file as a ``task_template`` table, with a custom fields column if needed."""
    parsed_df = materialize(parse_files(read_template_file(spark, path)))
    if not find_unreadable_files(parsed_df).isEmpty():
        raise InputError(f"{path} is not a JSON array of steps")
    steps_df = materialize(steps_with_fields(parsed_df).drop("leaves"))
    return (
        steps_df.drop(CUSTOM_FIELDS)
        if steps_df.dropna(subset=CUSTOM_FIELDS).isEmpty()
        else steps_df
    )


def read_template_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a single JSON file as a ``template_files`` table with ``template_id`` 1."""
    require_path(spark, path, "task_template")
    return _decode_file_text(read_listed_files(spark, [path], "template_id"))


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into a ``steps`` array column, which is null if the file is unreadable.

    A readable file is an array of objects whose known fields are strings or integers, or a list
    of those for ``depends_on``. Any field may be null or missing.
    """
    # Spark's parser ignores trailing content and accepts a single object as an array. To reject
    # both, wrap the text in a two-element array that ends with a sentinel holding the text's hash.
    checksum = F.md5("file_text")
    wrapped_json = F.concat(
        F.lit("["), "file_text", F.lit(',[{"id_task":"'), checksum, F.lit('"}]]')
    )
    steps = F.get("_parsed", 0)
    sentinel = F.get("_parsed", 1)
    is_valid = (F.get(sentinel.id_task, 0).try_cast("string") == checksum) & F.forall(
        steps, _is_valid_step
    )
    return (
        TEMPLATE_FILES.conform(files_df)
        .withColumn(
            "_parsed",
            F.from_json(
                wrapped_json, f"array<array<{_STEP_SCHEMA}>>", _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn("steps", F.when(is_valid, F.transform(steps, _cast_step)))
        .drop("_parsed")
    )


def steps_of(parsed_df: DataFrame) -> DataFrame:
    """Explode ``parse_files`` output into one row per step, with a 1-based ``step_no``."""
    return parsed_df.select(
        "template_id", F.posexplode("steps").alias("index", "step")
    ).select("template_id", (F.col("index") + 1).alias("step_no"), "step.*")


def find_unreadable_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that ``parse_files`` could not parse, with a ``reason`` column."""
    reason = F.nvl2("file_text", F.lit("not a JSON array of steps"), F.lit("missing"))
    return (
        parsed_df.filter(F.col("steps").isNull())
        .drop("steps")
        .withColumn("reason", reason)
    )


def _decode_file_text(files_df: DataFrame) -> DataFrame:
    text = F.ltrim(F.col("file_bytes").cast("string"), F.lit("\N{BYTE ORDER MARK}"))
    return files_df.select("template_id", "file_path", text.alias("file_text"))


def _has_type(value: Column, pattern: str) -> Column:
    return value.isNull() | F.schema_of_variant(value).rlike(pattern)


def _is_valid_step(step: Column) -> Column:
    dependencies = step.depends_on.try_cast("array<variant>")
    is_valid = step.isNotNull() & F.coalesce(
        F.forall(
            dependencies, lambda dependency: _has_type(dependency, _TEXT_OR_INTEGER)
        ),
        _has_type(step.depends_on, "^VOID$"),
    )
    for name in _TEXT_FIELDS:
        is_valid &= _has_type(step[name], _TEXT_OR_INTEGER)
    return is_valid


def _cast_step(step: Column) -> Column:
    depends_on = F.array_compact(step.depends_on.try_cast("array<string>"))
    return F.struct(
        *(step[name].try_cast("string").alias(name) for name in _TEXT_FIELDS),
        F.coalesce(depends_on, F.array()).alias("depends_on"),
    )
