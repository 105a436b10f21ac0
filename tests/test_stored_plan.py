"""Test the stored plan: crash consistency, incremental extension, and template migration."""

import json
import re
from dataclasses import replace
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cutover import Graph, InputError, Plan, Progress, Template, Workspace
from cutover.functions.bloom import bloom_anti_join, bloom_filter_rows
from cutover.jobs import adoption, stored_plan
from cutover.jobs.custom_fields import select_draft
from cutover.plans.graph import build_progress_graph
from cutover.queries import graphs, upkeep
from cutover.sources.schemas import TEMPLATE
from cutover.sources.step_fields import PLAN_FIELDS
from cutover.storage.exports import read_graph, write_graph
from cutover.workspace import OUTPUT_SETTING
from tests import datasets
from tests.support import (
    assert_tables_equal,
    run_sql_statement,
    stopping_at_step,
    tuples,
)

TEMPLATE_DRAFT = """[
    {"id_task": 1, "type_task": "SOURCE", "estimate": {"days": 2.5, "by": [null, {}]}},
    {"id_task": "2", "type_task": "SOURCE", "depends_on": [1], "owner": null},
    {"id_task": "5", "type_task": "PRODUCT", "depends_on": [1]},
    {"id_task": "8", "type_task": "PRODUCT", "depends_on": [5, 5]}]"""
CONFLICTING_ID_DRAFT = '[{"id_task": "1", "type_task": "SOURCE"}, {"id_task": "a_1", "type_task": "SOURCE"}]'


def make_versioned_graph(spark, version: int) -> Graph:
    df = spark.range(2, numPartitions=2).select(F.lit(version).alias("version"))
    return Graph(df, df)


def read_versions(output) -> list[int]:
    vertices, edges = map(tuples, read_graph(output).tables.values())
    assert vertices == edges
    return [version for (version,) in edges]


def create_drafts_df(spark, *texts: str):
    return datasets.create_df(
        spark, "template_files", [(i, "", text) for i, text in enumerate(texts)]
    )


def parse_vertex_fields(vertices) -> dict:
    json_rows = tuples(vertices.selectExpr("name", "to_json(custom_fields)").dropna())
    return {name: json.loads(text, parse_float=Decimal) for name, text in json_rows}


def list_output_files(output) -> set[Path]:
    return {
        path
        for path in Path(output.folder).rglob("*")
        if "quarantine" not in path.parts
    }


@pytest.mark.parametrize("appending", [False, True])
def test_graph_write_is_atomic_when_interrupted_at_any_step(spark, output, appending):
    observed = []
    new_versions = [1, 1, 2, 2] if appending else [2, 2]
    for step in count():
        step_output, tables = output / str(step), make_versioned_graph(spark, 2).tables
        write_graph(step_output, make_versioned_graph(spark, 1))
        with stopping_at_step(step) as interrupted_at:
            step_output.write_together(*([{}, tables] if appending else [tables]))
        observed.append(read_versions(step_output))
        for name in tables:
            assert [
                version for (version,) in tuples(step_output.read(name), "version")
            ] == observed[-1]
        step_output.write_together({}, appended=make_versioned_graph(spark, 3).tables)
        assert [row.version for row in step_output.read("edges").sort(1).collect()] == [
            *observed[-1],
            3,
            3,
        ]
        assert sorted(path.name for path in Path(step_output.folder).iterdir()) == [
            "edges",
            "vertices",
        ]
        if not interrupted_at:
            break
    assert observed == [[1, 1], *[new_versions] * 5]


def test_failed_edge_write_preserves_previous_graph(spark, output):
    write_graph(output, make_versioned_graph(spark, 1))
    new_graph = make_versioned_graph(spark, 2)
    failing_edges = new_graph.edges.filter(
        F.raise_error("stopped by the test").isNull()
    )
    with pytest.raises(Exception, match="by the test"):
        write_graph(output, Graph(new_graph.vertices, failing_edges))
    assert read_versions(output) == [1, 1]


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark):
    stored_df = spark.range(200_000)
    keys = spark.range(-50, 5_000, 10)
    filtered_dfs = [
        bloom_filter_rows(stored_df, keys, ["id"], bits) for bits in (21, 7, 0)
    ]
    assert [df.join(keys, "id").count() for df in filtered_dfs] == [500] * 3
    sparse_count, dense_count, saturated_count = (df.count() for df in filtered_dfs)
    assert sparse_count == 500 < dense_count < 2_500 < saturated_count == 200_000
    assert tuples(bloom_anti_join(keys, stored_df, ["id"])) == [
        (i,) for i in range(-50, 0, 10)
    ]


@pytest.mark.parametrize("n_products", [10, 20_000])
def test_extend_plan_shuffle_is_bounded_by_incoming_rows(
    small, output, monkeypatch, capsys, n_products
):
    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    catalog = small.spark.range(n_products).selectExpr("id", "''", "''", "'S' || id")
    plan = Plan(catalog.toDF(*small.catalog.columns[:4]), small.template)
    stored_plan.load_plan(Progress(plan, small.updates), output)
    rows = [("7", None, None, "S7|NEW"), ("new", None, None, "S1")]
    incoming_plan = Plan(
        datasets.create_df(small.spark, "product_catalog", rows), small.template
    )
    materialized_dfs = []
    materialize = stored_plan.materialize
    monkeypatch.setattr(stored_plan, "materialize", materialize_spy)
    added_graph = stored_plan.extend_plan(incoming_plan, output)
    assert (added_graph.vertices.count(), added_graph.edges.count()) == (9, 19)
    for materialized_df in materialized_dfs:
        materialized_df.explain("formatted")
    exchange_row_counts = re.findall(
        r"QueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < max(map(float, exchange_row_counts)) <= 5


def test_json_template_custom_fields_propagate_to_loaded_and_added_tasks(
    spark, tmp_path, output
):
    edge_case_json = (
        '{"big": 1%s1, "tiny": 1e-300, "wide": 1.5e20, "twice": 1, "twice": "é"}'
        % ("0" * 40)
    )
    (tmp_path / "task_template.json").write_text(
        TEMPLATE_DRAFT.replace("null}", edge_case_json + "}")
    )
    for name, rows in {
        "product_catalog": [("7", None, None, "A")],
        "status_updates": [],
    }.items():
        datasets.create_df(spark, name, rows).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    workspace = Workspace(spark, str(tmp_path))
    assert "custom_fields" not in graphs.load_plan(spark, workspace.data_dir).columns

    stored_plan.load_plan(workspace.progress, output)
    incoming_catalog = datasets.create_df(
        spark, "product_catalog", [("7", None, None, "B")]
    )
    stored_plan.extend_plan(
        Plan(incoming_catalog, Template(workspace.template.steps)), output
    )
    vertices = read_graph(output).vertices
    estimate_fields = {"estimate": {"days": 2.5, "by": [None, {}]}}
    owner_fields = {
        "big": f"1{'0' * 40}1",
        "tiny": Decimal("1e-300"),
        "wide": 15 * 10**19,
        "twice": "é",
    }
    expected = {"1": estimate_fields, "2": {"owner": owner_fields}}
    assert parse_vertex_fields(vertices) == {
        f"{source}_{step}": fields
        for step, fields in expected.items()
        for source in "AB"
    }
    total_days = F.sum(F.variant_get("custom_fields", "$.estimate.days", "double"))
    assert vertices.agg(total_days).first()[0] == 5
    with pytest.raises(InputError, match="another template"):
        stored_plan.extend_plan(
            Plan(incoming_catalog, Template(workspace.template.steps[:1])), output
        )


def test_extra_template_columns_become_custom_fields(small, output):
    steps = small.table(TEMPLATE).withColumn(
        "story.points", F.expr("if(id_task = '6', 8, NULL)")
    )
    progress = Progress(Plan(small.catalog, Template.from_table(steps)), small.updates)
    stored_graph = stored_plan.load_plan(progress, output)
    assert parse_vertex_fields(stored_graph.vertices) == {
        f"{i}00_6": {"story.points": 8} for i in range(1, 5)
    }


def test_adoption_matches_hand_computed_results(small, output):
    early_update = datasets.create_df(
        small.spark, "status_updates", [("400_8", "committed", 9, 0)]
    )
    updates = small.updates.union(early_update)
    stored_plan.load_plan(Progress(small.plan, updates), output)
    draft = select_draft(create_drafts_df(small.spark, TEMPLATE_DRAFT), 0)
    outcomes = tuples(adoption.adopt_template(draft, updates, output))
    assert len(outcomes) == 28 + 4
    assert set(outcomes) >= {
        (0, "CRM_1", "kept", "done", 0, '{"estimate":{"by":[null,{}],"days":2.5}}'),
        (0, "HR_2", "kept", "ready", 1, '{"owner":null}'),
        (0, "300_5", "kept", "ready", 1, None),
        (0, "200_8", "added", "ready", 1, None),
        (0, "400_8", "added", "committed", 1, None),
        (0, "ERP_3", "removed", "committed", 1, None),
        (0, "100_6", "removed", "waiting", 3, None),
    }
    expected_graph = build_progress_graph(
        Progress(Plan(small.catalog, draft.template), updates)
    )
    assert_tables_equal(
        read_graph(output).rows().drop("custom_fields"), expected_graph.rows()
    )
    removed_statuses = {
        "300_6": "done",
        "CRM_3": "done",
        "CRM_4": "done",
        "ERP_3": "committed",
    }
    archive = output.read("archived_tasks").select("id_task", "reported")
    assert (archive.count(), dict(tuples(archive.dropna()))) == (16, removed_statuses)
    assert tuples(output.read("quarantine/updates"), "task", "status") == list(
        removed_statuses.items()
    )

    files_before = list_output_files(output)
    assert tuples(adoption.adopt_template(draft, updates, output)) == outcomes
    assert list_output_files(output) == files_before
    edited_draft = select_draft(
        create_drafts_df(small.spark, TEMPLATE_DRAFT.replace("2.5", "3")), 0
    )
    assert {
        row[2] for row in tuples(adoption.adopt_template(edited_draft, updates, output))
    } == {"kept"}
    assert (
        parse_vertex_fields(read_graph(output).vertices)["HR_1"]["estimate"]["days"]
        == 3
    )
    assert output.read("archived_tasks").count() == 16


def test_failed_or_interrupted_adoption_leaves_plan_consistent(small, output):
    colliding_df = datasets.create_df(
        small.spark, "product_catalog", [("400", "Ledger", "active", "WEB_a")]
    )
    progress = Progress(
        Plan(small.catalog.union(colliding_df), small.template), small.updates
    )
    stored_plan.load_plan(progress, output)
    files_before = list_output_files(output)
    drafts_df = create_drafts_df(small.spark, TEMPLATE_DRAFT, CONFLICTING_ID_DRAFT)
    draft = select_draft(drafts_df, 0)
    with pytest.raises(InputError, match="WEB_a_1"):
        adoption.adopt_template(select_draft(drafts_df, 1), small.updates, output)
    with pytest.raises(InputError, match="quarantine/updates"):
        adoption.adopt_template(draft, small.updates, replace(output, strict=True))
    assert list_output_files(output) == files_before

    with stopping_at_step(6) as interrupted_at:
        adoption.adopt_template(draft, small.updates, output)
    assert interrupted_at[0].endswith("template")
    expected_graph = build_progress_graph(
        Progress(progress.plan.with_template(draft.template), small.updates)
    )
    assert_tables_equal(
        read_graph(output).rows().drop("custom_fields"), expected_graph.rows()
    )
    assert stored_plan.read_plan(output).template.digest == draft.template.digest
    removed_df = adoption.adopt_template(draft, small.updates, output).filter(
        "outcome = 'removed'"
    )
    assert removed_df.count() == output.read_together("archived_tasks")[0].count() == 19


def test_adoption_rerun_is_noop_until_input_rows_are_added(
    spark, tmp_path, output, settings
):
    def run_adoption() -> list[tuple]:
        outcomes = upkeep.adopt_template(spark, datasets.write(tables, tmp_path))
        return tuples(outcomes, "id_task", "outcome")

    settings({OUTPUT_SETTING: output.folder})
    tables = {**datasets.small(), "template_files": [(1, "", TEMPLATE_DRAFT)]}
    first_run = run_adoption()
    files_before = list_output_files(output)
    assert (run_adoption(), list_output_files(output)) == (first_run, files_before)
    tables["product_catalog"].append(("500", "Late", None, "CRM"))
    assert set(run_adoption()) - set(first_run) == {
        ("500_5", "kept"),
        ("500_6", "removed"),
        ("500_8", "added"),
    }
    assert output.read("adopt_template/archived_tasks").count() == 16 + 1


@pytest.mark.parametrize("dataset", ["sf0.001", "odd", "small"])
def test_default_adoption_matches_reference_sql(spark, folder_of, tmp_path, dataset):
    def normalize_rows(table) -> list[tuple]:
        parsed = [(*row[:5], json.loads(row[5] or "{}")) for row in tuples(table)]
        return [(*row[:5], {**row[5], **dict.fromkeys(PLAN_FIELDS)}) for row in parsed]

    data_dir = folder_of(dataset)
    if dataset == "odd":
        tables = datasets.odd()
        texts = {
            -2: TEMPLATE_DRAFT.replace("2.5", "1"),
            -1: TEMPLATE_DRAFT,
            99: TEMPLATE_DRAFT.replace('"8"', '"9"'),
        }
        tables["template_files"] += [
            (template_id, "", text) for template_id, text in texts.items()
        ]
        data_dir = datasets.write(tables, tmp_path)
    outcomes = upkeep.adopt_template(spark, data_dir)
    assert dict(outcomes.dtypes) == adoption.OUTCOME_COLUMNS
    assert normalize_rows(outcomes) == normalize_rows(
        run_sql_statement("adoption_outcomes", data_dir)
    )
    assert outcomes.isEmpty() == (dataset == "small")
