"""Tests that jobs avoid unnecessary shuffles and keep partition sizes bounded."""

import re

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover import Output, Plan, Progress, Template
from cutover.forecasts import products
from cutover.functions.bloom import sparse_left_join
from cutover.functions.constants import create_literal_df
from cutover.functions.ordering import add_row_number
from cutover.jobs import adoption, plan_index, stored_plan, stored_statuses
from cutover.jobs.custom_fields import Draft
from cutover.jobs.repairs import repair_inputs
from cutover.jobs.stored_statuses import StoredReport, StoredStatuses
from cutover.operators import history, lineage, views
from cutover.plans.template import Direction
from cutover.storage import buckets, stored_table
from tests.support import assert_tables_equal, sort_rows, tuples

N_PRODUCTS = 1_200


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(settings):
    keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    settings(dict.fromkeys(keys, "-1"))


@pytest.fixture(scope="module")
def plan(small) -> Plan:
    """Build a plan where each product has its own source and a third also share the CRM source."""
    catalog = small.spark.range(N_PRODUCTS, numPartitions=2).selectExpr(
        "'p' || id AS id_product",
        "'' AS name_product",
        "'' AS status_product",
        "'S' || id || if(id % 3 = 0, '|CRM', '') AS source_systems",
    )
    return Plan(catalog, small.template).materialized


@pytest.fixture(scope="module")
def updates(spark) -> DataFrame:
    """Mark the first three steps done for each product's own source and for one unknown source."""
    return spark.range(3 * N_PRODUCTS + 3, numPartitions=2).selectExpr(
        "'S' || (id DIV 3) || '_' || (id % 3 + 1) AS task",
        "'done' AS status",
        "id % 3 AS batch_seq",
        "id AS row_seq",
        "timestamp_ntz '2025-01-01' + make_dt_interval(int(id % 3)) AS reported_at",
    )


@pytest.fixture
def executed(capsys):
    """Provide a function that collects a DataFrame and returns its executed physical plan."""

    def collect_and_explain(df: DataFrame) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return collect_and_explain


def get_shuffle_row_counts(executed_plan: str) -> list[float]:
    """Return the row count of each shuffle stage in an executed plan."""
    return list(
        map(
            float, re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", executed_plan)
        )
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""

    def count_rows(batches):
        for batch in batches:
            read_counter.add(len(batch))
            yield batch

    read_counter = df.sparkSession.sparkContext.accumulator(0)
    return df.mapInArrow(count_rows, df.schema.toNullable()), read_counter


@pytest.mark.parametrize("hub_links", [100, plan_index.HUB_LINKS])
def test_full_rewrite_does_not_shuffle_bucketed_tasks(
    plan, updates, output, executed, monkeypatch, hub_links
):
    monkeypatch.setattr(plan_index, "HUB_LINKS", hub_links)
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 600)
    updates = updates.withColumn("task", F.regexp_replace("task", "^S1_", "CRM_"))
    store = StoredReport(plan, output)
    store.initialize()
    assert get_shuffle_row_counts(executed(store.apply(updates, "it's 100%"))) == []
    assert len(store.read().inputFiles()) == 16
    assert_tables_equal(
        store.read(), Progress(plan, updates).tasks.select(store.read().columns)
    )


def test_add_row_number_needs_no_extra_shuffle_after_sort(plan, executed):
    assert (
        get_shuffle_row_counts(
            executed(add_row_number(plan.tasks, [], ["id_task"], "row_no"))
        )
        == []
    )


def test_large_lookup_shuffles_keys_instead_of_bucketed_table(
    spark, output, executed, monkeypatch
):
    def make_df(keys: list, version: int) -> DataFrame:
        return spark.createDataFrame([(key, version) for key in keys], table.schema)

    monkeypatch.setattr(stored_table, "MAX_BROADCAST_BYTES", 0)
    table = output.bucketed_table("t", "key bigint, n int", ["key"])
    key_batches = [
        [*range(9_000), 7, None],
        [*range(1_500), 8, None],
        [*range(1_200, 1_600), -1],
    ]
    expected = []
    for version, keys in enumerate(key_batches):
        (table.upsert if version else table.replace)(make_df(keys, version))
        expected = [row for row in expected if row[0] not in keys] + [
            (key, version) for key in keys
        ]
    assert tuples(table.read()) == sort_rows(expected)

    matched_df = table.look_up(spark.range(-2, 2_000).toDF("key")).select("stored.*")
    assert tuples(matched_df) == sorted(
        row for row in expected if row[0] in range(-2, 2_000)
    )
    assert (
        max(
            get_shuffle_row_counts(executed(matched_df))
            + get_shuffle_row_counts(executed(table.read()))
        )
        < 2_100
    )


def test_report_does_not_shuffle_task_rows(plan, updates, executed):
    report = Progress(plan, updates).report()
    assert max(get_shuffle_row_counts(executed(report))) < report.count() / 2


def test_small_increment_joins_bucketed_links_without_shuffle(
    plan, updates, output, executed, monkeypatch
):
    store = StoredReport(plan, output)
    increment_df = updates.filter("row_seq < 1200")
    store.initialize()
    monkeypatch.delattr(plan_index.PlanIndex, "with_neighbours")
    assert get_shuffle_row_counts(executed(store.apply(increment_df, "some"))) == []
    assert not store.table.superseded()
    assert_tables_equal(
        store.read(), Progress(plan, increment_df).tasks.select(store.read().columns)
    )
    store.apply(updates, "all")
    assert_tables_equal(
        store.read(), Progress(plan, updates).tasks.select(store.read().columns)
    )


def test_adopt_template_compares_only_changed_steps(
    plan, updates, output, executed, monkeypatch
):
    def compare_spy(old: DataFrame, new: DataFrame, template_id: int) -> DataFrame:
        row_counts.extend([old.count(), new.count()])
        return original_compare(old, new, template_id)

    row_counts = []
    original_compare = adoption._compared
    monkeypatch.setattr(adoption, "_compared", compare_spy)
    steps = (
        plan.template.to_table(plan.spark)
        .filter("id_task <> '7'")
        .withColumn("days", F.lit(2))
    )
    loaded = stored_plan.load_plan_if_changed(plan, updates, output)
    draft = Draft(1, Template.from_table(steps), leaves=None)
    outcomes = adoption.adopt_template(draft, updates, output, loaded)
    assert (row_counts, get_shuffle_row_counts(executed(outcomes))) == (
        [N_PRODUCTS + 1, 0],
        [],
    )
    distinct_outcomes = outcomes.select("outcome", "custom_fields").distinct()
    assert tuples(distinct_outcomes) == [("kept", '{"days":2}'), ("removed", None)]


def test_find_roots_does_not_generate_all_tasks(plan, monkeypatch):
    monkeypatch.delattr(Plan, "tasks_of")
    names = create_literal_df(
        plan.spark, [("p3",), ("CRM_2",), ("p3_2",), (None,)], root="string"
    )
    roots = lineage.find_roots(plan.with_template(plan.template), names)
    assert tuples(roots) == [
        ("CRM_2", "SOURCE", "CRM", 400, "2"),
        ("p3", "PRODUCT", "p3", 2, None),
    ]


def test_merge_joins_bucketed_statuses_without_shuffle(
    plan, updates, output, executed, monkeypatch
):
    def look_up_spy(table, df: DataFrame, keep_missing: bool) -> DataFrame:
        lookup_results.append(original_look_up(table, df, keep_missing))
        return lookup_results[-1]

    lookup_results = []
    original_look_up = stored_table.StoredTable.look_up
    monkeypatch.setattr(stored_table.StoredTable, "look_up", look_up_spy)
    store = StoredStatuses(plan, output)
    store.initialize()
    store.merge(updates, "all")
    assert [get_shuffle_row_counts(executed(df)) for df in lookup_results] == [[]]
    n_done = 3 * N_PRODUCTS
    expected = [(None, plan.tasks.count() - n_done), ("done", n_done)]
    assert tuples(store.read().groupBy("status").count()) == expected


def test_status_transition_partitions_scale_with_log_size(
    plan, updates, executed, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_BUCKET_ROWS", 300)
    for log_df, n_partitions in ((updates, 16), (updates.union(updates), 32)):
        transitions = history.status_transitions(plan, log_df)
        assert f", {n_partitions}), REPARTITION_BY_NUM" in executed(transitions)
        assert tuples(transitions) == [
            (step, None, "done", N_PRODUCTS, N_PRODUCTS) for step in "123"
        ]


def test_initial_report_load_does_not_materialize_tasks(
    plan, updates, output, monkeypatch
):
    monkeypatch.delattr(stored_statuses, "materialize")
    store = StoredReport(plan, output)
    store.initialize(updates)
    assert store.table.n_versions() == plan.tasks.count() + 3
    assert_tables_equal(
        store.read(), Progress(plan, updates).tasks.select(store.read().columns)
    )


def test_attempts_shuffle_once_and_match_with_skew_handling(odd, executed):
    attempts = products._attempts(odd.updates)
    assert len(get_shuffle_row_counts(executed(attempts))) == 1
    assert_tables_equal(attempts, products._attempts(odd.updates, busy_updates=3))


def test_sparse_left_join_avoids_full_shuffle_above_broadcast_limit(updates, executed):
    renames = updates.filter("row_seq < 40").select(
        "task", F.lower("task").alias("new_task")
    )
    log_df = updates.withColumn("task", F.nullif("task", F.lit("S1_1")))
    joined_df = sparse_left_join(log_df, renames, ["task"], max_bytes=0)
    assert max(get_shuffle_row_counts(executed(joined_df))) <= 40
    assert_tables_equal(joined_df, log_df.join(renames, "task", "left"))


def test_lineage_view_builds_edges_only_for_reachable_owners(
    plan, updates, executed, monkeypatch
):
    roots = lineage.find_roots(
        plan, create_literal_df(plan.spark, [("p3",)], root="string")
    )
    monkeypatch.setattr(lineage, "hint_if_small", lambda df: df)
    view = views.build_lineage_view(Progress(plan, updates), roots, Direction.UPSTREAM)
    assert 0 < max(get_shuffle_row_counts(executed(view.rows("root")))) < 100


def test_repair_inputs_avoids_redundant_log_scans(plan, updates, output, monkeypatch):
    def read_back_spy(self, name: str, *args) -> DataFrame:
        df, read_counters[name] = with_read_counter(
            original_read_back(self, name, *args)
        )
        return df

    read_counters = {}
    original_read_back = Output._read_back
    monkeypatch.setattr(Output, "_read_back", read_back_spy)
    misspelled_df = updates.withColumn("task", F.regexp_replace("task", "^S1_", "s-1_"))
    log_df, read_counters["log"] = with_read_counter(misspelled_df)
    repaired_df = repair_inputs(Progress(plan, log_df), output).filter("n_repaired > 0")
    assert tuples(repaired_df, "id_task", "new_status") == [
        (f"S1_{step}", "done") for step in "123"
    ]
    assert (
        read_counters["log"].value + read_counters["status_updates"].value
        <= 4 * updates.count()
    )
