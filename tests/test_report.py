"""Test plan and task report rules against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from cutover import Direction, InputError, Plan, Progress, Step, Template
from cutover.functions.constants import create_literal_df
from cutover.operators import dashboard, lineage, views
from cutover.plans import graph, validation
from cutover.plans import template as templates
from tests import datasets
from tests.support import tuples

STATUSES = {
    "CRM": "done done done done - - waiting",
    "ERP": "done done committed waiting - - waiting",
    "HR": "done ready waiting waiting - - ready",
    "WEB": "waiting waiting waiting waiting - - waiting",
    "100": "- - - - ready waiting -",
    "200": "- - - - done waiting -",
    "300": "- - - - waiting done -",
    "400": "- - - - waiting waiting -",
}


def build_report_with(workspace, products=(), updates=()) -> dict:
    """Return report rows by task ID after appending catalog rows and a final batch of updates."""
    catalog = workspace.catalog.union(
        datasets.create_df(workspace.spark, "product_catalog", products)
    )
    last_batch = [(*update, 9, row_seq) for row_seq, update in enumerate(updates)]
    status_log = workspace.updates.union(
        datasets.create_df(workspace.spark, "status_updates", last_batch)
    )
    report = Progress(Plan(catalog, workspace.template), status_log).report()
    return {row.id_task: row for row in report.collect()}


def test_statuses_and_prerequisites(small):
    report = build_report_with(small)
    assert {task: row.status for task, row in report.items()} == {
        f"{owner}_{step}": status
        for owner, statuses in STATUSES.items()
        for step, status in enumerate(statuses.split(), 1)
        if status != "-"
    }
    assert report["100_6"].depends_on == ["100_5", "CRM_4", "ERP_4"]
    assert report["ERP_7"].depends_on == ["100_6", "200_6"]
    assert report["WEB_1"].depends_on == []


def test_reported_status_takes_precedence_and_only_exact_done_unblocks(small):
    report = build_report_with(
        small, updates=[("HR_7", "waiting"), ("HR_1", "Done"), ("NOPE_1", "done")]
    )
    assert [report[f"HR_{step}"].status for step in "127"] == [
        "Done",
        "waiting",
        "waiting",
    ]
    assert len(report) == 28


def test_report_handles_dirty_catalog_rows(small):
    products = [
        ("500", "", None, None),
        ("600", None, None, "\tERP\N{NO-BREAK SPACE}|"),
        ("200", "Alpha", None, None),
        (None, "No id", None, "GHOST"),
    ]
    report = build_report_with(small, products, updates=[("500_5", "done")])
    assert {row.worked_on for row in report.values()} == {*STATUSES, "500", "600", ""}
    assert [report[f"{p}_5"].related_to for p in (500, 600, 200)] == [
        "500",
        None,
        "Risk feed",
    ]
    assert report["500_6"].status == "ready"
    assert report["600_5"].depends_on == ["ERP_2", "_2"]


def test_task_id_collisions_raise_and_are_listed_by_validation(spark):
    template = Template([Step("1", None, "SOURCE"), Step("a_1", None, "PRODUCT")])
    plan = Plan(
        datasets.create_df(spark, "product_catalog", [("x", None, None, "x_a")]),
        template,
    )
    updates = datasets.create_df(spark, "status_updates", [("x_a_1", "done", 0, 0)])
    with pytest.raises(InputError, match="x_a_1"):
        Progress(plan, updates).report()
    assert tuples(validation.all_findings(plan, updates)) == [
        ("name_clash", "x_a_1", 2)
    ]


def test_invalid_templates_are_rejected(small, monkeypatch):
    with pytest.raises(InputError, match="repeated"):
        Template([Step("1", None, "SOURCE"), Step("1", None, "PRODUCT")])
    monkeypatch.setattr(templates, "MAX_STEPS", 6)
    with pytest.raises(InputError, match="at most 6"):
        Template.from_table(
            datasets.create_df(small.spark, "task_template", datasets.TEMPLATE)
        )


def test_dashboard_groups_owners_by_name_and_orders_statuses(small):
    tasks = small.progress.tasks
    assert tuples(
        dashboard.compute_status_totals(tasks), "sort_no", "status", "n_tasks"
    ) == [
        (1, "done", 9),
        (2, "committed", 1),
        (3, "ready", 3),
        (4, "waiting", 15),
    ]
    product_tasks = tasks.filter(F.col("type_task") == "PRODUCT")
    shares = tuples(dashboard.compute_status_share(product_tasks), "status", "pct")
    assert shares == [("done", 25.0), ("ready", 12.5), ("waiting", 62.5)]
    counts_by_owner = dashboard.count_status_by_owner(product_tasks, descending=True)
    assert tuples(counts_by_owner, "sort_no", "related_to", "status", "n_tasks")[
        :3
    ] == [
        (1, "Sales report", "done", 1),
        (2, "Sales report", "ready", 1),
        (3, "Sales report", "waiting", 2),
    ]


def test_graph_vertex_and_edge_counts(small):
    plan_graph = graph.build_plan_graph(small.plan)
    assert (plan_graph.vertices.count(), plan_graph.edges.count()) == (36, 64)
    assert plan_graph.without_links().edges.count() == 59
    assert plan_graph.of_types(["TASK"]).edges.count() == 31


def test_graph_has_no_dangling_edges(odd):
    plan_graph = graph.build_plan_graph(odd.plan)
    assert (
        plan_graph.induced(plan_graph.vertices).edges.count()
        == plan_graph.edges.count()
    )


@pytest.mark.parametrize(
    ("root", "direction", "names", "n_edges"),
    [
        ("100", Direction.UPSTREAM, "ERP ERP_1 ERP_2 ERP_3 ERP_4", 21),
        ("CRM", Direction.DOWNSTREAM, "CRM_7 ERP_7", 15),
    ],
)
def test_lineage_views_show_reported_statuses_only(
    small, root, direction, names, n_edges
):
    roots = lineage.find_roots(
        small.plan, create_literal_df(small.spark, [(root,)], root="string")
    )
    view = views.build_lineage_view(small.progress, roots, direction)
    vertices = {row.name: row for row in view.vertices.collect()}
    assert set(vertices) == {
        *"100 100_5 100_6 CRM CRM_1 CRM_2 CRM_3 CRM_4".split(),
        *names.split(),
    }
    assert view.edges.count() == n_edges
    assert vertices["100"].title == "ID: 100\nName: Sales report\nStatus: active"
    assert vertices["100_5"].color == "darkgrey"
    assert vertices["100_5"].title == (
        "ID: 100_5\nDescription: Repoint inputs\nType: PRODUCT\nStatus: None"
    )
