"""End-to-end tests for the batch jobs: quarantine, strict mode, reruns and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from cutover import Direction, InputError, Plan, Progress, cli
from cutover.functions.constants import create_literal_df
from cutover.jobs import reports, stored_plan
from cutover.plans.graph import build_plan_graph
from cutover.sources.schemas import CATALOG, TEMPLATE
from cutover.storage.exports import read_graph, write_graph
from cutover.storage.outputs import REPLACED_SUFFIX
from cutover.workspace import OUTPUT_SETTING, STRICT_SETTING
from tests import datasets
from tests.spreadsheets import build_workbook
from tests.support import assert_tables_equal, tuples


def test_strict_load_accepts_valid_inputs(small, output):
    strict_output = replace(output, strict=True)
    assert stored_plan.validate_inputs(
        small.plan, small.updates, strict_output
    ).isEmpty()
    graph = stored_plan.load_plan(small.progress, strict_output)
    assert (graph.vertices.count(), graph.edges.count()) == (36, 64)


@pytest.mark.parametrize(
    ("products", "updates", "quarantine"),
    [
        ([(None, "No id")], [], "catalog_rows"),
        ([("500", None, None, "100")], [], "structure"),
        ([], [("NOPE_1", "done", 5, 1)], "updates"),
        ([], [(None, "done", 5, 1)], "updates"),
    ],
)
def test_strict_load_fails_before_writing_plan(
    small, output, products, updates, quarantine
):
    catalog = small.catalog.union(
        datasets.create_df(small.spark, "product_catalog", products)
    )
    log_df = datasets.create_df(small.spark, "status_updates", updates)
    progress = Progress(Plan(catalog, small.template), log_df)
    strict_output = replace(output, strict=True)
    with pytest.raises(InputError, match=f"quarantine/{quarantine}"):
        stored_plan.load_plan(progress, strict_output)
    assert output.read(f"quarantine/{quarantine}").count() == 1
    assert not Path(output.path("vertices")).exists()


def test_strict_validation_allows_only_non_fatal_findings(small, odd, output):
    warning_rows = [("500", None, None, None), ("600", None, None, "CRM|")]
    catalog = small.catalog.union(
        datasets.create_df(small.spark, "product_catalog", warning_rows)
    )
    strict_output = replace(output, strict=True)
    findings = stored_plan.validate_inputs(
        Plan(catalog, small.template), small.updates, strict_output
    )
    assert tuples(findings) == [("empty_source", "600", 1), ("no_sources", "500", 1)]
    with pytest.raises(InputError, match="findings"):
        stored_plan.validate_inputs(odd.plan, odd.updates, strict_output)


def test_lineage_views_are_readable_by_root_and_unmatched_names_quarantined(
    small, output
):
    names = create_literal_df(
        small.spark, [("100",), ("400",), ("999",), ("999",)], root="string"
    )
    reports.write_lineage_views(small.progress, names, Direction.UPSTREAM, output)
    assert [read_graph(output, root).vertices.count() for root in ("100", "400")] == [
        13,
        8,
    ]
    assert tuples(output.read("quarantine/unmatched_names")) == [("999",)]
    with pytest.raises(InputError, match="999"):
        reports.run_reports(small.progress, replace(output, strict=True), "999")
    assert not Path(output.path("task_report")).exists()


def test_extend_plan_is_idempotent_and_matches_combined_catalog(odd, output):
    write_graph(output, build_plan_graph(odd.plan))
    extension = Plan(odd.register, odd.template)
    assert not stored_plan.extend_plan(extension, output).edges.isEmpty()
    assert stored_plan.extend_plan(extension, output).rows().isEmpty()
    expected = build_plan_graph(Plan(odd.catalog.union(odd.register), odd.template))
    key_cols = ["type", "name", "target"]
    assert_tables_equal(
        read_graph(output).rows().select(key_cols), expected.rows().select(key_cols)
    )
    assert_tables_equal(
        build_plan_graph(stored_plan.read_plan(output, odd.template)).edges,
        expected.edges,
    )


def test_reports_job_runs_from_spreadsheets_and_reruns_from_tables(
    small, tmp_path, output
):
    tables = datasets.small()
    (tmp_path / "catalog").mkdir()
    for i, row in enumerate(tables["product_catalog"]):
        (tmp_path / "catalog" / f"{i}.xlsx").write_bytes(
            build_workbook(CATALOG.required, row)
        )
    steps = [dict(zip(TEMPLATE.columns, step)) for step in tables["task_template"]]
    (tmp_path / "steps.json").write_text(json.dumps(steps))
    status_files = [tmp_path / "z first.xlsx", tmp_path / "a second.xlsx"]
    for batch_seq, path in enumerate(status_files):
        updates = [
            update[:2] for update in tables["status_updates"] if update[2] == batch_seq
        ]
        path.write_bytes(build_workbook(("task", "status"), *updates))
    (tmp_path / "run.toml").write_text(
        f'catalog = "{tmp_path}/catalog/*.xlsx"\n'
        f'template = "{tmp_path}/steps.json"\n'
        f"statuses = {json.dumps(list(map(str, status_files)))}\n"
        f'output = "{output.folder}"\n'
        'inspect_source = "CRM"\n'
        "strict = true\n"
    )
    base_args = ["reports", "--config", str(tmp_path / "run.toml")]
    assert cli.main([*base_args, "--inspect-product", "100", "--workbooks"]) == 0
    assert_tables_equal(output.read("task_report"), small.progress.report())
    assert output.read("product_status_view/vertices").count() == 13
    assert output.read("source_status_view/vertices").count() == 10
    assert len(list(Path(output.path(reports.WORKBOOKS_DIR)).glob("*.xlsx"))) == 1

    # Simulate a partial file left by an interrupted write.
    Path(output.path("task_report"), "part-torn.parquet").write_bytes(b"PAR1")
    table_args = [
        "--catalog",
        f"{small.data_dir}/product_catalog.parquet",
        "--statuses",
    ]
    assert cli.main([*base_args, *table_args]) == 0
    assert tuples(output.read("dashboard_tables/overall"), "status", "n_tasks") == [
        ("waiting", 28)
    ]
    assert output.read("task_report").count() == 28
    assert output.read("product_status_view/vertices").isEmpty()
    assert list(
        Path(output.folder + REPLACED_SUFFIX).glob("task_report/*/part-torn.parquet")
    )


def test_missing_input_fails_before_writing_output(small, output, capsys):
    args = ["reports", "--output", output.folder, "--statuses", "gone.xlsx"]
    assert cli.main(args) == 2
    assert "missing setting(s) catalog, template" in capsys.readouterr().err
    args += ["--catalog", f"{small.data_dir}/product_catalog.parquet"]
    args += ["--template", f"{small.data_dir}/task_template.parquet"]
    assert cli.main(args) == 2
    assert "not found at gone.xlsx" in capsys.readouterr().err
    assert not Path(output.folder).exists()


def test_cli_lists_and_runs_named_queries(small, odd, output, settings, capsys):
    settings({OUTPUT_SETTING: "", STRICT_SETTING: "false"})
    assert cli.main(["list"]) == 0
    assert "export_graph" in capsys.readouterr().out
    export_args = ["query", "export_graph", "--data", small.data_dir]
    assert cli.main([*export_args, "--output", output.folder]) == 0
    assert output.read("export_graph/edges").count() == 64
    assert cli.main(["query", "load_plan", "--data", odd.data_dir, "--strict"]) == 2
