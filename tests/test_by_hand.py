"""Test ties, nulls and boundaries in the planning and log queries against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from cutover.queries import all_queries
from tests import datasets
from tests.support import tuples

# Task order: prepare the source (s), migrate each product (p), decommission the source (z).
TEMPLATE = [
    ("s", None, "SOURCE", []),
    ("p", None, "PRODUCT", ["s"]),
    ("z", None, "SOURCE", ["p"]),
]
MONDAY = datetime(2025, 1, 6)
ONE_MICROSECOND = timedelta(microseconds=1)


def day(number: float) -> datetime:
    return MONDAY + timedelta(days=number)


def make_product_row(
    product_id, sources: str | None, team: str | None = None, name: str = "Name"
) -> tuple:
    return product_id, name, None, sources, None, None, team


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        name: str, catalog: list[tuple], log: list[tuple], **tables
    ) -> list[tuple]:
        """Run the query ``name`` on the given tables and return its sorted rows.

        ``log`` holds ``(task, status[, reported_at])`` in submission order and is loaded twice.
        """
        updates = [
            (task, status, 1, i, *reported_at)
            for i, (task, status, *reported_at) in enumerate(log)
        ]
        tables |= {"task_template": TEMPLATE, "product_catalog": catalog}
        tables["status_updates"] = updates * 2
        return tuples(all_queries()[name](spark, datasets.write(tables, tmp_path)))

    return run_query


def test_rank_tasks_by_unblocked_count(run):
    sources_by_product = {
        "1": "A",
        "2": "A|B",
        "3": "A|C",
        "4": "C",
        "5": "C",
        "6": "B",
    }
    log = [
        ("B_s", "done"),
        ("4_p", "waiting"),
        ("5_p", "done"),
        ("5_p", None),
        ("6_p", "done"),
    ]
    assert run(
        "unlock_ranking",
        [make_product_row(*entry) for entry in sources_by_product.items()],
        log,
    ) == [
        ("2_p", "waiting", 1, 0, 2),
        ("A_s", "waiting", 2, 2, 1),
        ("C_s", "waiting", 1, 1, 2),
    ]


def test_find_out_of_order_tasks(run):
    catalog = [
        make_product_row("1", "A|B"),
        make_product_row("2", "A|B"),
        make_product_row("3", "A"),
        make_product_row("4", "C"),
    ]
    log = [("A_s", "committed"), ("B_s", "Done"), ("C_s", "done"), ("C_z", "ready")]
    log += [("1_p", "done"), ("2_p", "committed"), ("3_p", "Done")]
    assert run("out_of_order_tasks", catalog, log) == [
        ("1_p", "done", "A_s", "committed"),
        ("1_p", "done", "B_s", "Done"),
        ("2_p", "committed", "B_s", "Done"),
        ("C_z", "ready", "4_p", "ready"),
    ]


def test_compute_sprint_delivery(run):
    catalog = [
        make_product_row("1", "A", "Blue"),
        make_product_row("1", "A", "Red"),
        make_product_row("2", "A", "Red"),
    ]
    log = [
        ("1_p", "done", day(0)),
        ("1_p", "committed", day(14) - ONE_MICROSECOND),
        ("2_p", "committed", day(1)),
        ("2_p", "committed", day(14)),
        ("2_p", "done", day(14)),
        ("3_p", "committed", day(0) - ONE_MICROSECOND),
        ("3_p", "done"),
        ("A_s", "committed", day(1)),
    ]
    assert run("sprint_delivery", [*catalog, make_product_row("3", "A")], log) == [
        (date(2024, 12, 23), None, 1, 0, 0, 0.0),
        (date(2025, 1, 6), "Red", 2, 1, 0, 50.0),
        (date(2025, 1, 20), "Red", 1, 1, 1, 100.0),
    ]


def test_find_stale_commitments(run):
    log = [
        (None, "sets the present", day(30)),
        ("1_p", "committed", day(16)),
        ("2_p", "committed", day(16) - ONE_MICROSECOND),
        *(("3_p", "committed", day(0)), ("3_p", None), ("3_p", "committed", day(10))),
        ("3_p", "committed", day(5)),
        ("4_p", "committed"),
        *(("A_s", "committed", day(0)), ("A_s", "done", day(1))),
    ]
    assert run(
        "stale_commitments",
        [make_product_row(product_id, "A") for product_id in "1234"],
        log,
    ) == [
        ("2_p", "PRODUCT", "2", date(2025, 1, 21), 14),
        ("3_p", "PRODUCT", "3", date(2025, 1, 11), 25),
    ]


def test_find_late_overrides(run):
    log = [
        *(
            ("tie", "first", day(2)),
            ("tie", "second", day(2)),
            ("tie", None, day(1) + ONE_MICROSECOND),
        ),
        *(("same status", "done", day(2)), ("same status", "done", day(1))),
        *(("same moment", "done", day(1)), ("same moment", "ready", day(1))),
        *(("undated", "done", day(1)), ("undated", "ready")),
        *((None, "done", day(2)), (None, "ready", day(1))),
    ]
    assert run("late_overrides", [], log) == [("tie", None, 1, 2, "second", 86_399)]


def test_catalog_change_impact(run):
    catalog = [
        make_product_row("1", "A|B"),
        make_product_row("2", "A"),
        make_product_row("3", "A"),
    ]
    register_rows = [
        make_product_row(1.0, "A"),
        make_product_row(2.0, "A", name=None),
        make_product_row(3.0, "A"),
    ]
    register_rows += [make_product_row(4.0, None)]
    assert run(
        "catalog_change_impact",
        catalog,
        [("A_s", "done")],
        register_export=register_rows,
    ) == [
        ("1_p", "changed", "waiting", "ready", 0, 1, False),
        ("2_p", "changed", "ready", "ready", 0, 0, True),
        ("4_p", "added", None, "waiting", 0, 0, False),
        ("B_s", "removed", "waiting", None, 0, 0, False),
        ("B_z", "removed", "waiting", None, 0, 1, False),
    ]


def test_forecast_team_completion(run):
    team_by_product = {"1": "Late", "2": "Late", "3": "Done", "4": None, "5": None}
    log = [
        ("1_p", "done", day(77)),
        ("1_p", "committed", day(83)),
        ("3_p", "done", day(7) - ONE_MICROSECOND),
        ("4_p", "done"),
    ]
    catalog = [
        make_product_row(product_id, "A", team)
        for product_id, team in team_by_product.items()
    ]
    # The regression slope for counts of eleven zeros followed by a one is 5.5 / 143.
    assert run("team_finish_forecast", catalog, log) == [
        (None, 1, 0.0, None),
        ("Done", 0, 0.0, 0.0),
        ("Late", 2, pytest.approx(1 / 26), pytest.approx(52)),
    ]
