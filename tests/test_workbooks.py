"""Tests for workbook parsing and the queries that read workbooks."""

import subprocess
import sys
import zipfile
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cutover import InputError
from cutover.jobs import landing, reports
from cutover.plans.progress import REPORT_COLUMNS
from cutover.queries import drafts, intake, streams
from cutover.sources import folders, listing, workbooks, xlsx
from cutover.sources.workbooks import CATALOG_SHEET, STATUS_SHEET, Workbooks
from cutover.storage import files as paths
from cutover.storage.workbook_export import read_workbooks
from tests import datasets
from tests.spreadsheets import (
    read_reference_rows,
    package,
    build_inline_rows_xml,
    build_workbook,
)
from tests.support import assert_tables_equal, sort_rows, run_sql_statement, tuples

STATUS_HEADER = ("task", "status")
SHARED_STRINGS_XML = (
    "<si><t>plain</t></si>"
    '<si><r><t xml:space="preserve">rich </t></r><r><rPr><b/></rPr><t>text</t></r>'
    "<rPh><t>hint</t></rPh></si>"
)


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', "plain"),
        ('<c t="s"><v>1</v></c>', "rich text"),
        ('<c t="inlineStr"><is><t> a&#13;\nb </t></is></c>', " a\r\nb "),
        ('<c t="inlineStr"><is><t>a_x0009_b_x005F_x0041_</t></is></c>', "a\tb_x0041_"),
        ('<c t="str"><f>TRIM("x")</f><v>x</v></c>', "x"),
        ("<c><v>3.00051336600E+09</v></c>", "3000513366"),
        ("<c><f>1+1</f><v>2.0</v></c>", "2"),
        ("<c><v>12345678901234567891</v></c>", "12345678901234567891"),
        ("<c><v>1.250E+1</v></c>", "1.250E+1"),
        ('<c t="b"><v>1</v></c>', "true"),
        ('<c t="b"><v>0</v></c>', "false"),
        ('<c t="e"><v>#N/A</v></c>', "#N/A"),
        ('<c t="inlineStr"><is><t/></is></c>', None),
        ("<c><f>A1</f></c>", None),
    ],
)
def test_parses_cell_values(cell, text):
    rows = dict(
        xlsx.read_first_sheet(package(f"<row>{cell}</row>", SHARED_STRINGS_XML))
    )
    assert rows == ({1: {1: text}} if text else {})


def test_handles_sparse_or_missing_cell_references_in_any_namespace():
    rows = '<row r="3"><c r="AB3"><v>1</v></c><c><v>2</v></c></row><row><c/><c><v>3</v></c></row>'
    content = package(rows, namespace="http://purl.oclc.org/ooxml/spreadsheetml/main")
    assert dict(xlsx.read_first_sheet(content)) == {3: {28: "1", 29: "2"}, 4: {2: "3"}}


def test_validates_each_file_independently(spark):
    valid_workbook = build_workbook(
        ("sprint", "status", "task", "task"), ("1", "done", "a", "b"), (), ("2",)
    )
    # The corrupt files are synthetic test data.
    contents = [
        valid_workbook,
        build_workbook(STATUS_HEADER),
        None,
        b"",
        valid_workbook[:-30],
        package(build_inline_rows_xml([STATUS_HEADER, ("a", "done")]) + "<row>"),
        build_workbook(("Task", "status"), ("a", "done")),
        build_workbook((), STATUS_HEADER),
    ]
    files_df = datasets.create_df(
        spark, "status_workbooks", [(i, "f", c) for i, c in enumerate(contents)]
    )
    decoded = Workbooks.decode(files_df, STATUS_SHEET).materialized()
    assert [
        row[1:] for row in tuples(decoded.audit(), "file_key", "verdict", "n_rows")
    ] == [
        ("ok", 2),
        ("ok", 0),
        ("missing", 0),
        *[("unreadable", 0)] * 3,
        *[("bad_header", 0)] * 2,
    ]
    assert tuples(decoded.rows()) == [(0, 2, "a", "done", "f"), (0, 4, None, None, "f")]


def test_maps_dutch_headers_and_keeps_leftmost_duplicate_column(spark):
    content = build_workbook(
        (
            "Bronnen",
            "Dossiernr.",
            "id_product",
            "Status",
            "name_product",
            "PO-er scrumteam",
        ),
        ("A|B", "007", "ignored", "active", " Name ", "po"),
    )
    files_df = datasets.create_df(spark, "catalog_workbooks", [(1, "f", content)])
    assert tuples(Workbooks.decode(files_df, CATALOG_SHEET).rows()) == [
        (1, 2, "007", " Name ", "active", "A|B", None, None, None, "po", None, "f")
    ]


@pytest.mark.parametrize(
    "held_bytes", [workbooks.HELD_BYTES, 1], ids=["kept", "read twice"]
)
def test_rejects_partially_corrupt_files_and_keeps_last_row_per_number(
    monkeypatch, held_bytes
):
    def build_numbered_rows_xml(*rows: tuple) -> str:
        return "".join(
            build_inline_rows_xml([row]).replace("<row>", f'<row r="{row_num}">')
            for row_num, *row in rows
        )

    monkeypatch.setattr(workbooks, "HELD_BYTES", held_bytes)
    unordered_xml = build_numbered_rows_xml(
        (3, "a", "old"), (1, *STATUS_HEADER), (2, None, "done"), (3, "a", "new")
    )
    # Intentionally corrupt the end of each sheet so that many valid rows are parsed first.
    valid_xml = build_inline_rows_xml([STATUS_HEADER] * 2_000)
    corrupt_sheets = [
        valid_xml + '<row><c t="s"><v>7</v></c></row>',
        valid_xml + build_numbered_rows_xml((10**30, "a", "done")),
    ]
    contents = list(map(package, [unordered_xml, *corrupt_sheets]))
    input_batch = pa.record_batch(
        {"key": [0, 1, 2], "path": ["f"] * 3, "content": contents}
    )
    records = pa.Table.from_batches(
        workbooks.decode_batches(STATUS_SHEET, [input_batch])
    )
    assert tuples(
        records, "batch_seq", "verdict", "n_without_key", "row_seq", "status"
    ) == [
        (0, None, None, 2, "done"),
        (0, None, None, 3, "new"),
        (0, "ok", 1, None, None),
        (1, "unreadable", 0, None, None),
        (2, "unreadable", 0, None, None),
    ]


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak memory from /proc")
def test_decodes_million_row_sheet_within_100_mb(tmp_path):
    strings = [
        "task",
        "status",
        *(f"source {i}_40" for i in range(xlsx.MAX_SHEET_ROWS - 1)),
    ]
    row_template = '<row><c t="s"><v>%d</v></c><c t="s"><v>1</v></c></row>'
    rows = "".join(row_template % i for i in range(len(strings)) if i != 1)
    (tmp_path / "full").write_bytes(
        package(rows, "".join(f"<si><t>{s}</t></si>" for s in strings))
    )
    script = """
import re, sys, pyarrow as pa
from cutover.sources.workbooks import STATUS_SHEET, decode_batches
peak = lambda: int(re.search(r"VmHWM:\\s*(\\d+)", open("/proc/self/status").read())[1])
file = pa.record_batch({"key": [1], "path": ["f"], "content": [open(sys.argv[1], "rb").read()]})
before, n_rows = peak(), 0
for batch in decode_batches(STATUS_SHEET, [file]):
    n_rows += len(batch["task"].drop_null())
print(n_rows, peak() - before, batch["task"][-2], sep=",", end="")
"""
    command = [sys.executable, "-c", script, tmp_path / "full"]
    stdout = subprocess.check_output(command, cwd=Path(__file__).parents[1], text=True)
    n_rows, peak_increase_kb, last_task = stdout.split(",")
    assert (int(n_rows), last_task) == (len(strings) - 2, strings[-1])
    assert int(peak_increase_kb) < 100_000


@pytest.fixture(params=["on the executors", "through Hadoop"])
def file_access(request, settings, monkeypatch) -> None:
    if request.param == "through Hadoop":
        settings({listing.SCHEMES_SETTING: "hdfs"})
    else:
        for driver_function in ("entries", "sizes"):
            monkeypatch.delattr(paths, driver_function)
        monkeypatch.delattr("pyspark.sql.DataFrameReader.load")


def test_list_folder_returns_all_visible_files_with_sizes(spark, tmp_path, file_access):
    assert folders.files_in_folder(spark, str(tmp_path), "*", "no").isEmpty()
    visible_file_sizes = {f"team {i % 7}/w={i % 3}/{i} 100%.xlsx": i for i in range(40)}
    visible_file_sizes |= {"a/b/c/_d=1/deep.xlsm": 5, "folder.xlsx/in.xlsx": 1}
    for name in [
        *visible_file_sizes,
        "notes.txt",
        ".a.xlsx",
        "_tmp/a.xlsx",
        "b._COPYING_/a.xlsx",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * visible_file_sizes.get(name, 1))
    listing_df = listing.list_folder(spark, f"file://{tmp_path}/", "*.xls{x,m}")
    assert tuples(listing.with_content(listing_df)) == sorted(
        (f"file:{tmp_path}/{name}", size, b"x" * size)
        for name, size in visible_file_sizes.items()
    )


def test_partitions_by_listed_size_and_reads_deleted_file_as_null(
    spark, tmp_path, monkeypatch
):
    for i in range(60):
        (tmp_path / f"{i}.xlsx").write_bytes(bytes(100))
    listing_df = listing.list_folder(spark, str(tmp_path), "*.xlsx")
    (tmp_path / "7.xlsx").unlink()
    monkeypatch.setattr(listing, "BYTES_PER_TASK", 200)
    files_df = listing.with_content(listing_df)
    assert files_df.rdd.getNumPartitions() >= 30
    assert tuples(files_df.groupBy(F.length("content")).count()) == [
        (None, 1),
        (100, 59),
    ]


def test_preserves_listed_order_and_reads_missing_files_as_null(
    spark, tmp_path, file_access
):
    for name, content in {
        "z [1] 100%+é.xlsx": b"z",
        "a.xlsx": b"a",
        "empty.xlsx": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    names = ["z [1] 100%+é.xlsx", "gone.xlsx", "a.xlsx", "empty.xlsx", "a.xlsx"]
    listed_df = folders.read_listed_files(
        spark, [str(tmp_path / name) for name in names], "no"
    )
    assert tuples(listed_df, "no", "file_bytes") == list(
        enumerate([b"z", None, b"a", b"", b"a"], 1)
    )
    discovered_df = folders.files_in_folder(spark, str(tmp_path), "*.xlsx", "no")
    assert tuples(discovered_df, "no", "file_bytes") == [(1, b"a"), (2, b""), (3, b"z")]


def test_invalid_files_are_quarantined_or_raise_in_strict_mode(spark, output):
    rows = [
        (1, "good", build_workbook(STATUS_HEADER, ("a", "done"))),
        (2, "bad", build_workbook(("task",))),
    ]
    files_df = datasets.create_df(spark, "status_workbooks", rows)
    assert landing.land_status_workbooks(files_df, output).count() == 1
    assert tuples(
        output.read("quarantine/status_workbooks"), "file_path", "reason"
    ) == [("bad", "no header for status")]
    with pytest.raises(InputError, match="bad_header"):
        landing.land_status_workbooks(files_df, replace(output, strict=True))


def test_workbook_report_quarantines_invalid_rows_with_source_location(
    spark, small, output
):
    header = CATALOG_SHEET.required
    catalog_files = [
        (
            1,
            "one",
            build_workbook(
                header, ("1", "Name", None, "A"), (None, "No id", None, "C")
            ),
        ),
        (2, "two", build_workbook(header, ("1", "Name", None, "B"))),
    ]
    done_updates = [(task, "done") for task in ("A_2", "B_2", "C_1")]
    status_files = [(7, "log", build_workbook(STATUS_HEADER, *done_updates))]
    report_df = reports.run_workbook_report(
        datasets.create_df(spark, "catalog_workbooks", catalog_files),
        datasets.create_df(spark, "status_workbooks", status_files),
        small.template,
        output,
    )
    assert ("1_5", "ready") in tuples(report_df, "id_task", "status")
    assert tuples(output.read("quarantine/catalog_rows"), "file_path", "row_seq") == [
        ("one", 3)
    ]
    assert tuples(output.read("quarantine/updates"), "file_path", "row_seq") == [
        ("log", 4)
    ]
    assert read_workbooks(output, reports.WORKBOOKS_DIR, REPORT_COLUMNS).count() == 12


def test_queries_accept_folders_of_files_instead_of_tables(spark, tmp_path):
    template = b'[{"id_task": 1, "type_task": "SOURCE"}]'
    contents = {
        "task_template.json": template,
        "template_files/draft.json": template,
        "catalog_workbooks/a.xlsx": build_workbook(
            CATALOG_SHEET.required, ("7", "Name", None, "A")
        ),
        "status_workbooks/1.xlsx": build_workbook(STATUS_HEADER, ("A_1", "committed")),
        "status_workbooks/2.xlsx": build_workbook(STATUS_HEADER, ("A_1", "done")),
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    report_df = intake.workbook_task_report(spark, str(tmp_path))
    assert tuples(report_df, "id_task", "status") == [("A_1", "done")]
    assert tuples(drafts.template_step_order(spark, str(tmp_path))) == [(1, "1", 1, "")]


def run_reference_ingestion(data_dir: str, layout) -> tuple[list[tuple], list[tuple]]:
    """Return the expected rows (with file paths) and audit records for a table of workbooks."""
    rows, audit = [], []
    for file in pq.read_table(
        f"{data_dir}/{layout.kind}_workbooks.parquet"
    ).to_pylist():
        key, path, file_rows = file[layout.file_key], file["file_path"], []
        try:
            sheet = {
                row_num: {
                    layout.aliases.get(header, header): value
                    for header, value in row.items()
                }
                for row_num, row in read_reference_rows(file["file_bytes"]).items()
            }
            verdict = (
                "ok" if set(layout.required) <= set(sheet.pop(1)) else "bad_header"
            )
        except zipfile.BadZipFile:
            verdict = "missing" if file["file_bytes"] is None else "unreadable"
        if verdict == "ok":
            file_rows = [
                (key, row_num, *map(row.get, layout.columns), path)
                for row_num, row in sheet.items()
            ]
        rows += file_rows
        audit.append(
            (
                layout.kind,
                key,
                path,
                verdict,
                len(file_rows),
                sum(not r[2] for r in file_rows),
            )
        )
    return rows, audit


def test_supplied_workbooks_match_reference_reader(spark, folder_of, tmp_path):
    data_dir = folder_of("sf0.01")
    catalog, catalog_audit = run_reference_ingestion(data_dir, CATALOG_SHEET)
    updates, status_audit = run_reference_ingestion(data_dir, STATUS_SHEET)
    expected_by_query = {
        intake.read_catalog_workbooks: catalog,
        intake.read_status_workbooks: updates,
    }
    for query, rows in expected_by_query.items():
        assert tuples(query(spark, data_dir)) == sort_rows(row[:-1] for row in rows)
    audit_df = intake.workbook_intake_audit(spark, data_dir)
    assert tuples(audit_df) == sort_rows(catalog_audit + status_audit)

    update_log = [
        (task, status, batch, row, path)
        for batch, row, task, status, path in sorted(updates)
    ]
    latest_by_task = {
        update[0]: update for update in update_log if update[0] is not None
    }
    assert tuples(streams.stream_status_workbooks(spark, data_dir)) == sort_rows(
        latest_by_task.values()
    )

    landed_tables = {
        "product_catalog": [row[2:-1] for row in catalog],
        "status_updates": [update[:4] for update in update_log],
        "task_template": tuples(pq.read_table(f"{data_dir}/task_template.parquet")),
    }
    expected = run_sql_statement("task_report", datasets.write(landed_tables, tmp_path))
    assert_tables_equal(intake.workbook_task_report(spark, data_dir), expected)
