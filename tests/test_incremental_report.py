"""Tests that incremental reports match a full recompute and small batches need little I/O."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cutover import InputError, Plan, Progress, Step, Template, Workspace
from cutover.jobs import stored_statuses
from cutover.jobs.plan_index import PlanIndex
from cutover.jobs.stored_statuses import StoredReport, StoredStatuses
from cutover.storage import files, outputs
from cutover.storage.stored_table import StoredTable
from tests import datasets
from tests.support import (
    assert_tables_equal,
    run_sql_statement,
    stopping_before_commit,
    tuples,
)


def assert_matches_full_recompute(store: StoredReport, plan: Plan, updates) -> None:
    report = store.read()
    assert_tables_equal(report, Progress(plan, updates).tasks.select(report.columns))


def list_data_files(output) -> set[Path]:
    return {
        path
        for path in Path(output.folder).rglob("part-*")
        if "quarantine" not in path.parts
    }


def read_table_rows(paths: set[Path], table: str) -> list[dict]:
    return [
        row
        for path in paths
        if table in path.parts
        for row in pq.read_table(path).to_pylist()
    ]


def make_large_catalog(spark, n_products: int):
    """Build a catalog where each product has its own source and a third also share source CRM."""
    return spark.range(n_products).selectExpr(
        "'p' || id AS id_product",
        "'' AS name_product",
        "'' AS status_product",
        "'S' || id || if(id % 3 = 0, '|CRM', '') AS source_systems",
    )


def test_small_merge_reads_only_a_fraction_of_files(
    small, output, settings, monkeypatch
):
    def make_updates(source_ids: range, step: int):
        rows = [(f"S{i}_{step}", "done", step, i) for i in source_ids]
        return datasets.create_df(small.spark, "status_updates", rows)

    def load_spy(table: StoredTable, *paths: str):
        df = original_load(table, *paths)
        scanned_files.update(tuple(path.split("/")[-2:]) for path in df.inputFiles())
        return df

    plan = Plan(make_large_catalog(small.spark, 3_000), small.template)
    monkeypatch.setattr(outputs, "MIN_BUCKET_ROWS", 40)
    settings({"spark.sql.shuffle.partitions": "128"})
    store = StoredReport(plan, output)
    settings({"spark.sql.shuffle.partitions": "8"})
    store.initialize()
    store.apply(large_batch := make_updates(range(3_000), 1), "large")

    scanned_files = set()
    original_load = StoredTable._load
    existing_files = list_data_files(output)
    with monkeypatch.context() as patch:
        patch.setattr(StoredTable, "_load", load_spy)
        # This catalog raises an error if it is ever scanned.
        guarded_plan = Plan(
            plan.catalog.filter(F.raise_error("read").isNull()), plan.template
        )
        changes = StoredReport(guarded_plan, output).merge(
            small_batch := make_updates(range(10), 2), "small"
        )
    for path_fragment, max_files in {
        "/links/": 10,
        "-snapshot": 40,
        "-changes": 30,
    }.items():
        candidates = {
            path.parts[-2:] for path in existing_files if path_fragment in str(path)
        }
        assert (
            0 < len(candidates & scanned_files) <= max_files < len(candidates) / 4
        ), path_fragment
    assert Counter(row.cause for row in changes.collect()) == {
        "reported": 10,
        "derived": 16,
    }
    assert (
        len(read_table_rows(list_data_files(output) - existing_files, "report")) == 30
    )
    assert_matches_full_recompute(store, plan, large_batch.union(small_batch))


@pytest.mark.parametrize("dataset", ["odd", "tangled"])
def test_full_rewrite_matches_incremental_upsert(
    spark, folder_of, output, monkeypatch, dataset
):
    workspace = Workspace(spark, folder_of(dataset))
    initial_updates = workspace.updates.filter("pmod(hash(batch_seq, row_seq), 2) = 0")
    monkeypatch.setattr(outputs, "MIN_BUCKET_ROWS", 20)
    results = []
    for strategy, threshold in {"patched": 100, "swept": 0}.items():
        monkeypatch.setattr(stored_statuses, "SWEEP_SHARE", threshold)
        store = StoredReport(workspace.plan, output / strategy)
        store.initialize(initial_updates)
        affected_df = store.apply(workspace.updates, "all")
        assert len(store.table.superseded()) == (strategy == "swept")
        results.append(
            (affected_df, store.table.read(), store.output.read("quarantine/updates"))
        )
    for upserted_df, rewritten_df in zip(*results):
        assert_tables_equal(rewritten_df, upserted_df)
    assert_matches_full_recompute(store, workspace.plan, workspace.updates)


def test_full_rewrite_for_large_batch_is_atomic(small, output):
    def make_updates(source_ids: range, step: int):
        rows = [(f"S{i}_{step}", "done", step, i) for i in source_ids]
        return datasets.create_df(small.spark, "status_updates", rows)

    plan = Plan(make_large_catalog(small.spark, 600), small.template)
    store = StoredReport(plan, output)
    store.initialize()
    assert store.table.n_versions() == plan.tasks.count()
    store.apply(small_batch := make_updates(range(5), 3), "few")
    # The last source (S600) is not in the catalog.
    large_batch = make_updates(range(600), 1).union(make_updates(range(601), 2))
    with pytest.raises(InputError, match="S600_2"):
        StoredReport(plan, replace(output, strict=True)).apply(large_batch, "many")
    with stopping_before_commit("many"):
        store.apply(large_batch, "many")
    assert_matches_full_recompute(store, plan, small_batch)
    assert not store.table.superseded()

    store.apply(large_batch, "many")
    assert len(store.table.superseded()) == 2
    assert_matches_full_recompute(store, plan, small_batch.union(large_batch))


def test_hot_key_is_split_across_files_and_filter_is_pushed_down(
    small, output, settings, capsys
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    catalog = make_large_catalog(small.spark, 30_000).withColumn(
        "source_systems", F.lit("CRM")
    )
    StoredReport(Plan(catalog), output).initialize()
    hot_key_df = small.spark.sql("SELECT 'SOURCE' AS type_task, 'CRM' AS worked_on")
    neighbours = PlanIndex(output).with_neighbours(hot_key_df)
    assert neighbours.select("neighbour").distinct().count() == 30_000
    assert len(neighbours.inputFiles()) > 2
    neighbours.explain("formatted")
    assert "EqualTo(worked_on,CRM)" in capsys.readouterr().out


@pytest.mark.parametrize("as_whole_catalog", [False, True])
def test_adding_product_writes_only_affected_tasks(small, output, as_whole_catalog):
    early_update = datasets.create_df(
        small.spark, "status_updates", [("500_5", "done", 9, 0)]
    )
    updates = small.updates.union(early_update)
    StoredReport(small.plan, output).initialize(updates)
    product = datasets.create_df(
        small.spark, "product_catalog", [("500", "Late", None, "CRM")]
    )
    new_plan = Plan(small.catalog.union(product), small.template)
    existing_files = list_data_files(output)

    store = StoredReport(new_plan, output)
    for _ in range(2):
        store.initialize() if as_whole_catalog else store.merge_catalog(product, "late")
    new_files = list_data_files(output) - existing_files
    tasks = sorted(
        (row["id_task"], row["status"]) for row in read_table_rows(new_files, "report")
    )
    assert tasks == [("500_5", "done"), ("500_6", "ready"), ("CRM_7", "waiting")]
    assert [
        len(read_table_rows(new_files, table)) for table in ("owners", "links")
    ] == [2, 2]
    assert_matches_full_recompute(store, new_plan, updates)


@pytest.mark.parametrize("dataset", ["odd", "tangled"])
def test_mixed_catalog_and_status_batches_match_full_recompute(
    spark, output, tmp_path, dataset
):
    rng = random.Random(3)
    tables = getattr(datasets, dataset)()
    all_products = tables["product_catalog"]
    log = [row[:4] for row in tables["status_updates"]]
    template = Workspace(spark, datasets.write(tables, tmp_path)).template
    columns = (
        "id_task",
        "worked_on",
        "related_to",
        "status",
        "reported",
        "batch_seq",
        "row_seq",
    )
    tables["status_updates"] = []
    for i in range(2):
        snapshot = rng.sample(all_products, 35)
        plan = Plan(datasets.create_df(spark, "product_catalog", snapshot), template)
        store = StoredReport(plan, output)
        store.initialize()
        tables["status_updates"] += log[i::2]
        store.apply(datasets.create_df(spark, "status_updates", log[i::2]), f"log-{i}")

        upsert_ids = [row[0] for row in rng.sample(all_products, 9)]
        upserts = [
            (id_product, *rng.choice(all_products)[1:]) for id_product in upsert_ids
        ]
        store.merge_catalog(
            datasets.create_df(spark, "product_catalog", upserts), f"rows-{i}"
        )
        tables["product_catalog"] = [
            row for row in snapshot if row[0] not in upsert_ids
        ] + upserts
        expected = run_sql_statement("task_states", datasets.write(tables, tmp_path))
        assert tuples(store.read(), *columns) == tuples(expected, *columns)


def test_failed_catalog_merge_leaves_report_and_index_unchanged(
    small, output, monkeypatch
):
    def fail_on_joint_commit(spark, path: str) -> None:
        if "_joint_commits" in path:
            raise RuntimeError("stopped by the test")
        original_create_marker(spark, path)

    store = StoredReport(small.plan, output)
    original_create_marker = files.create_marker
    store.initialize()
    updated_product = datasets.create_df(
        small.spark, "product_catalog", [("200", "Moved", None, "CRM")]
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="by the test"
    ):
        patch.setattr(files, "create_marker", fail_on_joint_commit)
        store.merge_catalog(updated_product, "moved")
    store.apply(small.updates, "log")
    assert_matches_full_recompute(store, small.plan, small.updates)
    store.merge_catalog(updated_product, "moved")
    catalog = small.catalog.filter("id_product <> '200'").union(updated_product)
    assert_matches_full_recompute(store, Plan(catalog, small.template), small.updates)


def test_merge_catalog_rejects_task_id_collision(spark, output):
    template = Template([Step("1", None, "PRODUCT"), Step("a_1", None, "PRODUCT")])
    first, second = (
        datasets.create_df(spark, "product_catalog", [(name,)]) for name in ("x", "x_a")
    )
    store = StoredReport(Plan(first, template), output)
    store.initialize()
    with pytest.raises(InputError, match="x_a_1"):
        store.merge_catalog(second, "clashing")
    StoredReport(Plan(second, template), output).initialize()
    assert tuples(store.read(), "id_task", "worked_on") == [
        ("x_a_1", "x_a"),
        ("x_a_a_1", "x_a"),
    ]


def test_changing_template_and_catalog_does_not_require_log_replay(small, output):
    early_update = datasets.create_df(
        small.spark, "status_updates", [("100_new", "committed", 9, 0)]
    )
    updates = small.updates.union(early_update)
    template = Template(
        [*small.template.steps[1:5], Step("new", None, "PRODUCT", ("3",))]
    )
    new_plan = Plan(small.catalog.filter("id_product <> '300'"), template)
    for store_cls in (StoredReport, StoredStatuses):
        store = store_cls(small.plan, output)
        store.initialize()
        store.merge(updates, "log")
    with pytest.raises(RuntimeError, match="for this template"):
        StoredReport(new_plan, output).merge(updates, "too early")

    for plan in (new_plan, small.plan):
        report = StoredReport(plan, output)
        statuses = StoredStatuses(plan, output)
        report.initialize()
        statuses.initialize()
        assert_matches_full_recompute(report, plan, updates)
        expected_statuses = tuples(
            report.read(), "id_task", "reported", "batch_seq", "row_seq"
        )
        assert tuples(statuses.read()) == expected_statuses
