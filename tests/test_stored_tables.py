"""Test stored tables with replays, late-arriving batches, and interrupted jobs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cutover import InputError, Progress
from cutover.functions.constants import create_literal_df
from cutover.jobs.stored_catalog import StoredCatalog
from cutover.jobs.stored_statuses import StoredReport, StoredStatuses
from cutover.storage import files
from cutover.storage.stored_table import StoredTable
from tests import datasets
from tests.support import assert_tables_equal, stopping_before_commit, tuples


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, output):
    table = StoredTable(
        spark, output.path("t [1]"), "key string, n int", ["key"], max_changes=2
    )
    assert table.read().isEmpty()
    expected = [("a", 0), ("a", 1), ("b", 0), (None, 0)]
    table.replace(create_literal_df(spark, expected, key="string", n="int"))
    initial_df = table.read()
    for n, key in enumerate(["a", None, "c", "a"], start=2):
        table.upsert(
            create_literal_df(spark, [(key, n), (key, -n)], key="string", n="int"),
            f"to/{n}",
        )
        expected = [row for row in expected if row[0] != key] + [(key, n), (key, -n)]
        assert sorted(tuples(table.read()), key=repr) == sorted(expected, key=repr)
    assert table.has("to/2")
    assert len(table.superseded()) >= 3
    assert initial_df.count() == 4


def test_lookup_prunes_buckets_by_key(spark, output):
    table = StoredTable(
        spark, output.path("t [1]"), "key bigint, n int", ["key"], n_buckets=16
    )
    # Lookup keys of a narrower type hash differently but must still match.
    lookup_keys = create_literal_df(spark, [(7,), (8,), (-1,), (None,)], key="int")
    assert table.look_up(lookup_keys).isEmpty()
    table.replace(spark.range(1_000).selectExpr("id AS key", "0 AS n"))
    assert len(table.read().inputFiles()) == 16
    assert table.read().columns == ["key", "n"]
    matched_df = table.look_up(lookup_keys)
    assert len(matched_df.inputFiles()) <= 4
    assert tuples(matched_df.select("key", "stored.n")) == [(7, 0), (8, 0)]


def test_lookup_returns_latest_row_after_bucket_count_changes(spark, output):
    table = StoredTable(
        spark, output.path("t"), "key string, n int", ["key"], 2, n_buckets=3
    )
    expected = dict.fromkeys("abcdef", 0)
    table.replace(
        create_literal_df(spark, list(expected.items()), key="string", n="int")
    )
    table = replace(table, n_buckets=5)
    lookup_keys = create_literal_df(spark, [(key,) for key in "abcdefg"], key="string")
    for n, key in enumerate("aagb", start=1):
        table.upsert(create_literal_df(spark, [(key, n)], key="string", n="int"))
        expected[key] = n
        assert tuples(table.look_up(lookup_keys).select("stored.*")) == sorted(
            expected.items()
        )
    assert tuples(table.read()) == sorted(expected.items())
    assert len(table.superseded()) == 3


def test_small_changes_are_compacted_without_rewriting_snapshot(spark, output):
    def make_versioned_df(n_rows: int, version: int):
        return spark.range(n_rows).selectExpr(
            "id AS key", f"sha(hex(id)) || {version} AS text"
        )

    table = StoredTable(
        spark, output.path("t"), "key bigint, text string", ["key"], max_changes=2
    )
    table.replace(make_versioned_df(5_000, 0))
    for version in (1, 2, 3):
        table.upsert(make_versioned_df(5 - version, version))
    assert [
        "changes" in folder.rpartition("/")[2] for folder in table.superseded()
    ] == [True] * 2
    version_counts = table.read().groupBy(F.right("text", F.lit(1))).count()
    assert tuples(version_counts) == [("0", 4_996), ("1", 1), ("2", 1), ("3", 2)]
    for version in (4, 5):
        table.upsert(make_versioned_df(4_000, version))
    assert len(table.superseded()) == 5
    assert table.read().filter("text LIKE '%0'").count() == 1_000


def test_changes_are_read_in_single_scan_regardless_of_label(spark, output):
    table_dir = output.path("9-changes/9-changes")
    table = StoredTable(
        spark, table_dir, "key bigint, n int", ["key"], n_buckets=4, min_bucket_rows=6
    )
    for n in range(11):
        table.upsert(
            spark.range(n, 11).selectExpr("id AS key", f"{n} AS n"),
            f"{99 - n}-changes/%",
        )
    matched_df = table.look_up(spark.range(11).toDF("key"))
    assert (
        tuples(matched_df.select("stored.*"))
        == tuples(table.read())
        == [(n, n) for n in range(11)]
    )
    assert (
        matched_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 2
    )


def test_long_history_is_listed_without_checking_every_commit_marker(
    spark, output, monkeypatch
):
    table = StoredTable(spark, output.path("t"), "key bigint", ["key"])
    for version in range(1, 2_000):
        Path(
            version_dir := f"{table.folder}/{version:08d}-changes.1-old{version}"
        ).mkdir(parents=True)
        Path(version_dir, "_COMMITTED").touch()
    table.replace(spark.range(2).toDF("key"), "whole")
    table.upsert(spark.range(3).toDF("key"), "more")
    with stopping_before_commit("stopped"):
        table.replace(spark.range(9).toDF("key"), "stopped")

    exists_calls, exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: exists_calls.append(args) or exists(*args)
    )
    assert tuples(table.read()) == [(0,), (1,), (2,)]
    assert (table.last_label(), table.has("old7"), table.has("stopped")) == (
        "more",
        True,
        False,
    )
    assert len(exists_calls) == 7


def test_interrupted_catalog_merge_preserves_rows_and_can_be_retried(odd, output):
    stored_catalog = StoredCatalog(output)
    stored_catalog.initialize(odd.catalog)
    initial_df = stored_catalog.table.read()
    with stopping_before_commit("register"):
        stored_catalog.merge(odd.register, "register")
    assert_tables_equal(stored_catalog.table.read(), initial_df)

    outcomes = stored_catalog.merge(odd.register, "register")
    assert {row.outcome for row in outcomes.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    merged_df = stored_catalog.table.read()
    assert {
        row.outcome for row in stored_catalog.merge(odd.register, "again").collect()
    } == {"unchanged"}
    assert_tables_equal(stored_catalog.table.read(), merged_df)
    quarantine_counts = (
        output.read("quarantine/catalog_rows").groupBy("delivery").count()
    )
    assert tuples(quarantine_counts) == [("again", 3), ("initial", 1), ("register", 3)]


def test_status_merge_handles_out_of_order_batches_and_restart(odd, output):
    batch_no = F.col("batch_seq") / 2**33
    batch_filters = {"new": batch_no >= 20, "old": batch_no < 25, "copy": batch_no == 3}

    def merge_batches() -> StoredStatuses:
        stored_statuses = StoredStatuses(odd.plan, output)
        stored_statuses.initialize()
        for label, condition in batch_filters.items():
            stored_statuses.merge(odd.updates.filter(condition), label)
        return stored_statuses

    with stopping_before_commit("old"):
        merge_batches()
    expected_df = odd.progress.reported_tasks.withColumnRenamed("reported", "status")
    actual_df = merge_batches().read()
    assert_tables_equal(actual_df, expected_df.select(actual_df.columns))
    quarantined_df = output.read("quarantine/updates").drop("delivery").distinct()
    assert_tables_equal(quarantined_df, odd.progress.unknown_updates().distinct())


def test_stored_report_propagates_status_advances_and_regressions(small, output):
    stored_report = StoredReport(small.plan, output)
    stored_report.initialize(small.updates)
    updates = [
        ("HR_1", None, 5, 0),
        ("WEB_1", "done", 5, 1),
        ("CRM_1", "too late", -1, 0),
    ]
    batch_df = datasets.create_df(small.spark, "status_updates", updates)
    assert tuples(stored_report.merge(batch_df, "first")) == [
        ("HR_1", "done", "waiting", "reported"),
        ("HR_2", "ready", "waiting", "derived"),
        ("WEB_1", "waiting", "done", "reported"),
        ("WEB_2", "waiting", "ready", "derived"),
    ]
    assert stored_report.merge(batch_df, "again").isEmpty()
    actual_df = stored_report.table.read()
    recomputed_df = Progress(small.plan, small.updates.union(batch_df)).tasks
    assert_tables_equal(actual_df, recomputed_df.select(actual_df.columns))


def test_strict_merge_rejects_entire_batch_with_invalid_row(small, output):
    stored_report = StoredReport(small.plan, replace(output, strict=True))
    stored_report.initialize()
    updates = [("WEB_1", "done", 0, 0), ("NOPE_1", "done", 0, 1)]
    with pytest.raises(InputError, match="NOPE_1"):
        stored_report.merge(
            datasets.create_df(small.spark, "status_updates", updates), "faulty"
        )
    assert tuples(stored_report.table.read().select("status").distinct()) == [
        ("waiting",)
    ]
