"""Tests for input schema validation, type coercion and JSON template ingestion."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cutover import InputError, Step
from cutover.jobs import landing
from cutover.sources import template_files
from cutover.sources.register import SHEET_HEADERS, normalize_headers
from cutover.sources.schemas import CATALOG, UPDATES
from cutover.sources.tables import read_table
from tests.support import assert_tables_equal, tuples


def test_errors_identify_missing_inputs_missing_columns_and_type_mismatches(
    small, tmp_path
):
    with pytest.raises(InputError, match="product_catalog not found"):
        read_table(small.spark, str(tmp_path / "nothing"), CATALOG)
    with pytest.raises(InputError, match="lacks the required column.*source_systems"):
        CATALOG.conform(small.catalog.drop("source_systems"))
    with pytest.raises(InputError, match="row_seq is string, not bigint"):
        UPDATES.conform(small.updates.withColumn("row_seq", F.lit("10")))


@pytest.mark.parametrize("stored_type", ["bigint", "double", "decimal(12, 2)"])
def test_numeric_product_ids_are_converted_to_digit_strings(small, stored_type):
    catalog = small.catalog.withColumn("id_product", F.lit(12345600).cast(stored_type))
    assert CATALOG.conform(catalog).first().id_product == "12345600"


def test_timezone_aware_timestamps_are_converted_to_utc(small):
    aware_timestamp = F.lit("2025-03-09 02:30:00.000001Z").cast("timestamp")
    updates = small.updates.withColumn("reported_at", aware_timestamp)
    assert UPDATES.conform(updates).first().reported_at == datetime(
        2025, 3, 9, 2, 30, 0, 1
    )


@pytest.mark.parametrize("file_format", ["csv", "orc"])
def test_read_table_supports_csv_and_orc(odd, output, file_format):
    for schema in (CATALOG, UPDATES):
        name = f"{schema.name}.{file_format}"
        output.write(name, odd.table(schema), file_format)
        assert_tables_equal(
            read_table(odd.spark, output.path(name), schema), odd.table(schema)
        )


def test_spreadsheet_headers_are_normalized(spark):
    raw_df = spark.range(1).select(
        "id", *(F.lit(header).alias(header) for header in SHEET_HEADERS)
    )
    row = normalize_headers(raw_df, SHEET_HEADERS).first().asDict()
    assert row == {name: header for header, name in SHEET_HEADERS.items()}
    with pytest.raises(InputError, match="Bronnen"):
        normalize_headers(raw_df.drop("Bronnen"), SHEET_HEADERS)


def test_json_templates_are_parsed_and_malformed_files_quarantined(
    spark, tmp_path, output
):
    steps = [
        {"id_task": 1, "type_task": "SOURCE"},
        {"id_task": "é", "depends_on": [1, None]},
    ]
    text = json.dumps(steps, indent=2, ensure_ascii=False)
    (tmp_path / "good.json").write_text(text, "utf-8-sig")
    # Intentionally truncated JSON.
    (tmp_path / "torn.json").write_text('[{"id_task": ')
    assert template_files.read_template(spark, str(tmp_path / "good.json")).steps == (
        Step("1", None, "SOURCE"),
        Step("é", None, None, ("1",)),
    )
    with pytest.raises(InputError, match="not a JSON array"):
        template_files.read_template(spark, str(tmp_path / "torn.json"))

    files = template_files.template_files_in_folder(spark, str(tmp_path))
    landed_df = landing.land_template_files(files, output)
    assert tuples(landed_df, "template_id", "step_no", "depends_on") == [
        (1, 1, []),
        (1, 2, ["1"]),
    ]
    assert tuples(output.read("quarantine/template_files"), "template_id") == [(2,)]
    with pytest.raises(InputError, match="torn.json"):
        landing.land_template_files(files, replace(output, strict=True))
