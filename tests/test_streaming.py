"""Tests for streaming jobs with restarts, late-arriving rows and duplicate files."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cutover import Output, Progress
from cutover.jobs import landing
from cutover.plans.updates import get_latest_updates
from cutover.queries import all_queries
from cutover.sources.folders import files_in_folder
from cutover.sources.schemas import CATALOG, UPDATES
from cutover.streaming import catalog, feeds, statuses, watching
from cutover.streaming.running import STATE_STORE_SETTINGS
from cutover.workspace import OUTPUT_SETTING
from tests import datasets
from tests.spreadsheets import build_workbook
from tests.support import (
    assert_tables_equal,
    run_sql_statement,
    stopping_before_commit,
    tuples,
)


def write_input_file(folder: Path, table: str, rows: list[tuple]) -> None:
    file_index = len(list(folder.glob("*.parquet")))
    pq.write_table(datasets.table(table, rows), folder / ".unfinished")
    (folder / ".unfinished").rename(folder / f"{file_index}.parquet")


def backdate(path: Path) -> None:
    """Set the modification time to three weeks ago to simulate an old file that was just moved in."""
    os.utime(path, (time.time() - 21 * 86_400,) * 2)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("job", ["latest_status", "daily_activity", "status_shares"])
def test_job_resumes_after_micro_batch_failure(odd, output, job):
    def run_job():
        updates_stream = feeds.replay_as_stream(
            odd.updates, UPDATES, output.path("arrivals")
        )
        plan_args = [odd.plan] if job == "status_shares" else []
        return getattr(statuses, job)(*plan_args, updates_stream, output).result()

    with stopping_before_commit("increment-1"):
        run_job()
    assert_tables_equal(run_job(), run_sql_statement(f"stream_{job}", odd.data_dir))
    assert len(list(Path(output.folder).glob("checkpoints/*/commits/[0-9]"))) == 3


@pytest.mark.parametrize(
    ("store", "suffix"), [(None, ".changelog"), ("HDFSBacked", ".delta")]
)
def test_state_store_defaults_to_rocksdb_unless_overridden(
    spark, output, inbox, store, suffix
):
    def run_job():
        updates_stream = feeds.read_table_stream(session, str(inbox), UPDATES)
        return statuses.latest_status(updates_stream, output).result()

    session = spark.newSession()
    conf_key = "spark.sql.streaming.stateStore.providerClass"
    if store:
        session.conf.set(
            conf_key, STATE_STORE_SETTINGS[conf_key].replace("RocksDB", store)
        )
    write_input_file(inbox, "status_updates", [("a", None, 5, 1), ("b", "ready", 5, 2)])
    run_job()
    session.conf.unset(conf_key)
    write_input_file(
        inbox, "status_updates", [("a", "too late", 4, 1), ("b", "done", 6, 1)]
    )
    with stopping_before_commit("increment-1"):
        run_job()
    assert tuples(run_job()) == [("a", None, 5, 1), ("b", "done", 6, 1)]
    state_files = Path(output.folder).glob("checkpoints/*/state/0/*/[12].*")
    assert {path.suffix for path in state_files} - {".crc"} == {suffix}
    assert [session.conf.get(key, None) for key in STATE_STORE_SETTINGS] == [None] * 3


def test_streaming_report_matches_batch_after_each_micro_batch(small, output, inbox):
    updates_stream = feeds.read_table_stream(small.spark, str(inbox), UPDATES)
    job = statuses.task_report(
        small.plan, updates_stream, output, interval="100 milliseconds"
    )
    updates = datasets.small()["status_updates"]
    try:
        assert tuples(job.read().groupBy("status").count()) == [("waiting", 28)]
        for rows in (
            updates[10:],
            updates + [("NOPE_1", "done", 7, 0), ("HR_1", "reopened", 7, 1)],
        ):
            write_input_file(inbox, "status_updates", rows)
            job.queries[0].processAllAvailable()
            expected_df = Progress(
                small.plan, small.spark.read.parquet(str(inbox))
            ).tasks
            assert_tables_equal(job.read(), expected_df.select(job.read().columns))
    finally:
        job.stop()
    assert tuples(output.read("quarantine/updates"), "task") == [("NOPE_1",)]


def test_catalog_tasks_are_written_exactly_once_across_restarts(small, output, inbox):
    class FailAfterWriteOutput(Output):
        def write(self, name, *args):
            result = super().write(name, *args)
            if name.startswith("tasks/"):
                raise RuntimeError("stopped by the test")
            return result

    def run_job(target: Output):
        catalog_stream = feeds.read_table_stream(small.spark, str(inbox), CATALOG)
        return catalog.catalog_tasks(small.template, catalog_stream, target).result()

    products = datasets.small()["product_catalog"]
    write_input_file(inbox, "product_catalog", products[:2])
    assert run_job(output).count() == 14
    write_input_file(
        inbox, "product_catalog", [*products, (None, "No id", None, "GHOST")]
    )
    with pytest.raises(StreamingQueryException, match="by the test"):
        run_job(FailAfterWriteOutput(output.spark, output.folder))
    assert_tables_equal(
        run_job(output), run_sql_statement("stream_catalog_tasks", small.data_dir)
    )
    assert tuples(output.read("quarantine/catalog_rows"), "name_product") == [
        ("No id",)
    ]


def test_late_arriving_workbook_does_not_overwrite_newer_status(spark, output, inbox):
    header = ("task", "status")
    file_batches = [
        {"sprint 10.xlsx": build_workbook(header, ("a", "done"), ("a", None))},
        # The second file is intentionally corrupt.
        {
            "sprint 9.xlsx": build_workbook(header, ("a", "ready"), ("b", "done")),
            "11.xlsx": b"text",
        },
    ]
    for file_batch in file_batches:
        for name, content in file_batch.items():
            (inbox / name).write_bytes(content)
        workbook_stream = feeds.read_status_workbook_stream(spark, str(inbox))
        result_df = statuses.workbook_statuses(workbook_stream, output).result()
    assert tuples(result_df.drop("file_path")) == [
        ("a", None, 10, 3),
        ("b", "done", 9, 3),
    ]
    quarantined_df = output.read("quarantine/status_workbooks")
    assert tuples(quarantined_df, "file_key", "verdict") == [(11, "unreadable")]


def test_folder_watcher_lists_once_per_poll_and_resumes(
    spark, output, inbox, monkeypatch
):
    def list_folder_spy(*args):
        listings.append(original_list_folder(*args))
        return listings[-1]

    listings = []
    original_list_folder = watching.list_folder
    monkeypatch.setattr(watching, "list_folder", list_folder_spy)
    contents = [build_workbook(("task", "status"), (f"t{i}", "done")) for i in range(5)]
    # The fourth file is empty to simulate a copy that has just started.
    for i, content in enumerate([*contents[:3], b"", contents[4]]):
        (inbox / f"{i}.xlsx").write_bytes(content)
    workbook_stream = feeds.read_status_workbook_stream(
        spark, str(inbox), files_per_increment=2
    )
    with stopping_before_commit("files-1"):
        statuses.workbook_statuses(workbook_stream, output)
    result_df = statuses.workbook_statuses(workbook_stream, output).result()
    assert (tuples(result_df, "batch_seq"), len(listings)) == (
        [(0,), (1,), (2,), (4,)],
        2,
    )

    (inbox / "3.xlsx").write_bytes(contents[3])
    job = statuses.workbook_statuses(workbook_stream, output, interval="1 hour")
    try:
        while not (job.queries[0].lastProgress or job.queries[0].awaitTermination(1)):
            pass
    finally:
        job.stop()
    assert tuples(job.read(), "task") == [(f"t{i}",) for i in range(5)]
    assert tuples(output.read("quarantine/status_workbooks"), "file_key") == [(3,)]


def test_table_stream_reads_files_regardless_of_age(spark, output, inbox):
    def run_job():
        updates_stream = feeds.read_table_stream(spark, str(inbox), UPDATES)
        return statuses.latest_status(updates_stream, output).result()

    write_input_file(inbox, "status_updates", [("a", "committed", 1, 1)])
    run_job()
    write_input_file(inbox, "status_updates", [("a", "done", 2, 1)])
    backdate(inbox / "1.parquet")
    assert tuples(run_job()) == [("a", "done", 2, 1)]


@pytest.mark.parametrize("order", [1, -1])
def test_stream_matches_batch_for_old_empty_and_duplicate_key_files(
    spark, output, inbox, order
):
    header = ("task", "status")
    file_batches = [
        {
            "a/sprint 3.xlsx": build_workbook(
                header, ("other", "in a"), ("tied", "in a")
            ),
            "sprint 9.xlsx": build_workbook(header, ("task", "in 9")),
            "void 4.xlsx": b"",
        },
        {
            "b/sprint 3.xlsx": build_workbook(header, ("tied", "in b")),
            "sprint 10.xlsx": build_workbook(header, ("task", "in 10")),
            "unnumbered.xlsx": build_workbook(header, ("other", "without number")),
        },
        {"void 5.xlsx": b""},
    ]
    for batch_index, file_batch in enumerate(file_batches[::order]):
        for name, content in file_batch.items():
            (inbox / name).parent.mkdir(exist_ok=True)
            (inbox / name).write_bytes(content)
            if batch_index:
                backdate(inbox / name)
        workbook_stream = feeds.read_status_workbook_stream(spark, str(inbox))
        streamed_df = statuses.workbook_statuses(workbook_stream, output).result()

    files_df = files_in_folder(spark, str(inbox), "*.xlsx", "batch_seq")
    batch_df = get_latest_updates(
        landing.land_status_workbooks(files_df, output / "batch")
    )
    expected = [("other", "in a"), ("task", "in 10"), ("tied", "in b")]
    assert (
        tuples(streamed_df, "task", "status")
        == tuples(batch_df, "task", "status")
        == expected
    )
    quarantined_df = output.read("quarantine/status_workbooks")
    assert tuples(quarantined_df, "file_key", "verdict") == [
        (4, "unreadable"),
        (5, "unreadable"),
    ]


def test_stateful_queries_match_full_recompute_after_appends(spark, tmp_path, settings):
    query_names = [
        "status_upsert",
        *(name for name in all_queries() if name.startswith("stream_")),
    ]

    def run_queries(folder: str) -> list:
        settings({OUTPUT_SETTING: str(tmp_path / folder)})
        data_dir = datasets.write(tables, tmp_path)
        with ThreadPoolExecutor(len(query_names)) as pool:
            results = pool.map(
                lambda name: all_queries()[name](spark, data_dir), query_names
            )
        return [df.toArrow() for df in results]

    def append_update(task: str, status: str, batch_seq: int) -> None:
        tables["status_updates"].append(
            (task, status, batch_seq, 2, datetime(2025, 3, batch_seq))
        )
        content = build_workbook(("task", "status"), (task, status))
        tables["status_workbooks"].append((batch_seq, f"{batch_seq}.xlsx", content))

    tables = {**datasets.small(), "status_updates": [], "status_workbooks": []}
    append_update("CRM_1", "committed", 1)
    append_update("ERP_1", "done", 9)
    initial_results = run_queries("kept")
    append_update("CRM_1", "done", 5)
    append_update("ERP_1", "too late", 6)
    tables["status_updates"].append(tables["status_updates"][0])
    tables["product_catalog"].append(("500", "Late", None, "CRM|NEW"))
    for stale, resumed, fresh in zip(
        initial_results, run_queries("kept"), run_queries("fresh")
    ):
        assert_tables_equal(resumed, fresh)
        assert tuples(stale) != tuples(fresh)
