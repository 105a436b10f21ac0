"""Tests that exports round-trip losslessly and reruns overwrite the previous output."""

import csv
import gzip
import io
import json
import zipfile
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cutover.plans.progress import REPORT_COLUMNS, flatten_report
from cutover.sources import xlsx
from cutover.storage.exports import write_report
from cutover.storage.workbook_export import read_workbooks, write_workbooks
from tests.spreadsheets import read_reference_rows
from tests.support import tuples

ESCAPE_FRAGMENTS = st.sampled_from(["_", "x", "0041", "_x005F", "\x00", "\r", "&"])


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.lists(ESCAPE_FRAGMENTS).map("".join), max_size=7))
def test_arbitrary_text_round_trips_through_workbook(row):
    buffer = io.BytesIO()
    xlsx.write_sheet(buffer, [row])
    cells = dict(xlsx.read_first_sheet(buffer.getvalue())).get(1, {})
    assert cells == {col_index: text for col_index, text in enumerate(row, 1) if text}


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            *[st.none() | st.text() | st.lists(ESCAPE_FRAGMENTS).map("".join)] * 3
        )
    )
)
def test_arbitrary_text_round_trips_through_batched_reads(rows):
    buffer = io.BytesIO()
    xlsx.write_sheet(buffer, rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(xlsx, "_BLOCK_CHARACTERS", 100)
        batches = list(xlsx.read_sheet_batches(buffer.getvalue(), 3))
    actual = [
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch))
    ]
    assert actual == [tuple(text or None for text in row) for row in rows if any(row)]


def test_read_workbooks_handles_resaved_workbook(spark, output):
    df = spark.range(4).selectExpr("id", "'<' || id AS word")
    write_workbooks(output, "books", df, ["id"], max_rows=2)
    with zipfile.ZipFile(output.path("books/part-000001.xlsx"), "a") as archive:
        archive.writestr("docProps/app.xml", "<Properties/>")
    expected = [(f"<{i}", str(i)) for i in range(4)]
    assert tuples(read_workbooks(output, "books", ["word", "id"])) == expected


def test_overwritten_export_is_readable_by_standard_parsers(odd, small, output):
    report = odd.progress.report()
    write_report(output, small.progress.report())
    write_report(output, report)

    csv.field_size_limit(2**20)
    csv_rows = []
    for path in Path(output.path("csv")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            csv_rows += [
                tuple(map(row.get, REPORT_COLUMNS)) for row in csv.DictReader(csv_file)
            ]
    assert sorted(csv_rows) == tuples(flatten_report(report).fillna(""))

    json_paths = Path(output.path("json")).glob("*.json")
    records = [
        json.loads(line)
        for path in json_paths
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(tuple(record.values()) for record in records) == tuples(report)


def test_compressed_export_preserves_rows_and_uses_gzip(odd, output):
    report = odd.progress.report()
    for df in write_report(output, report, compressed=True).values():
        assert tuples(flatten_report(df)) == tuples(flatten_report(report))
    contents = [
        gzip.decompress(path.read_bytes())
        for path in Path(output.folder).rglob("*.csv.gz")
    ]
    assert {data.partition(b"\n")[0].decode() for data in contents} == {
        ",".join(REPORT_COLUMNS)
    }


def test_workbooks_split_at_row_limit_and_rerun_removes_stale_parts(spark, output):
    def make_df(n_rows: int, word: str):
        return spark.range(n_rows).select("id", F.lit(word).alias("word"))

    assert write_workbooks(output, "books", make_df(10, "old"), ["id"], max_rows=4) == 3
    paths = sorted(Path(output.path("books")).glob("*.xlsx"))
    sheets = [read_reference_rows(path.read_bytes()) for path in paths]
    assert [[row["id"] for row in sheet.values()] for sheet in sheets] == [
        ["id", "0", "1", "2", "3"],
        ["id", "4", "5", "6", "7"],
        ["id", "8", "9"],
    ]
    unrelated_file = Path(output.path("books"), "notes.txt")
    unrelated_file.write_text("not the job's")
    write_workbooks(output, "books", make_df(1, "new"), ["id"], max_rows=4)
    assert list(Path(output.folder).rglob("*.xlsx")) == paths[:1]
    assert unrelated_file.read_text() == "not the job's"
    assert tuples(read_workbooks(output, "books", ["id", "word"])) == [("0", "new")]


def test_failed_overwrite_preserves_existing_table(spark, output):
    output.write("numbers", spark.range(3))
    failing_df = spark.range(9).filter(
        F.assert_true(F.col("id") < 8, "stopped by the test").isNull()
    )
    with pytest.raises(Exception, match="by the test"):
        output.write("numbers", failing_df)
    assert tuples(output.read("numbers")) == [(0,), (1,), (2,)]
    assert tuples(output.write("numbers", output.read("numbers").filter("id > 1"))) == [
        (2,)
    ]
