"""Test sprint scheduling, input repair, and custom fields on template steps."""

import json
import random
from collections import Counter

import pytest

from cutover import InputError, Plan, Progress, Workspace
from cutover.jobs.custom_fields import write_custom_fields
from cutover.jobs.repairs import repair_inputs
from cutover.operators import schedule as scheduling
from cutover.queries import drafts, planning
from cutover.storage import scratch
from tests import datasets
from tests.support import run_sql_statement, tuples


@pytest.mark.parametrize(
    ("dataset", "capacity"), [("odd", 2), ("tangled", 1), ("sf0.001", 20)]
)
def test_tasks_are_scheduled_in_earliest_feasible_sprint(
    spark, folder_of, dataset, capacity
):
    data_dir = folder_of(dataset)
    schedule = tuples(planning.sprint_schedule(spark, data_dir, capacity))
    waves = tuples(run_sql_statement("task_waves", data_dir), "id_task", "wave")
    assert [(task, sprint is None) for task, _, sprint in schedule] == [
        (t, wave is None) for t, wave in waves
    ]

    dependencies = dict(
        tuples(run_sql_statement("task_report", data_dir), "id_task", "depends_on")
    )
    sprint_by_task = {task: sprint for task, _, sprint in schedule}
    team_load = Counter(
        (team, sprint) for _, team, sprint in schedule if team is not None and sprint
    )
    assert max(team_load.values()) == capacity
    for task, team, sprint in schedule:
        if sprint is not None:
            earliest_sprint = 1 + max(
                sprint_by_task.get(dep, 0) for dep in dependencies[task].split("|")
            )
            assert sprint >= earliest_sprint
            assert all(
                team_load[team, skipped] == capacity
                for skipped in range(earliest_sprint, sprint)
            )


def test_materialization_count_is_independent_of_wave_count(
    spark, tmp_path_factory, monkeypatch
):
    def shared_folder_spy(session) -> str:
        calls_by_depth[depth] += 1
        return shared_folder(session)

    calls_by_depth = Counter()
    shared_folder = scratch.shared_folder
    monkeypatch.setattr(scratch, "shared_folder", shared_folder_spy)
    for depth in (2, 6):
        chain = [(f"{i}", None, "PRODUCT", [f"{i - 1}"]) for i in range(1, depth + 1)]
        tables = {
            "task_template": [("0", None, "SOURCE", []), *chain],
            "product_catalog": [("p", None, None, "CRM", None, None, "Team")],
        }
        data_dir = datasets.write(tables, tmp_path_factory.mktemp("chain"))
        expected = [
            ("CRM_0", None, 1),
            *((f"p_{step}", "Team", int(step) + 1) for step, *_ in chain),
        ]
        assert tuples(planning.sprint_schedule(spark, data_dir)) == expected
    assert calls_by_depth[6] == calls_by_depth[2]


@pytest.mark.parametrize("large_team_tasks", [100, 10_000])
@pytest.mark.parametrize("last_needs", ["6", "7"])
def test_schedule_orders_by_wave_availability_and_id_for_any_team_size(
    spark, tmp_path, monkeypatch, last_needs, large_team_tasks
):
    """Step 7 is a source step, so a product step that depends on it adds cross-team dependencies."""
    rng, capacity = random.Random(5), 2
    template = [*datasets.TEMPLATE, ("8", None, "PRODUCT", [last_needs, "5"])]
    teams = {
        f"{i}": ["Large", "Large", "Large", "Small", "", None][i % 6] for i in range(36)
    }
    sources = [f"S{i}" for i in range(20)]
    catalog = [
        (product_id, None, None, "|".join(rng.sample(sources, 2)), None, None, team)
        for product_id, team in teams.items()
    ]
    task_ids = [
        f"{owner}_{step[0]}" for owner in [*teams, *sources] for step in template
    ]
    updates = [
        (task, "done", 1, i) for i, task in enumerate(task_ids) if rng.random() < 0.3
    ]
    tables = {
        "task_template": template,
        "product_catalog": catalog,
        "status_updates": updates,
    }
    data_dir = datasets.write(tables, tmp_path)

    def get_earliest_sprint(task: str) -> int:
        return 1 + max(
            sprint_by_task.get(dep, 0) for dep in dependencies[task].split("|")
        )

    dependencies = dict(
        tuples(run_sql_statement("task_report", data_dir), "id_task", "depends_on")
    )
    waves = dict(tuples(run_sql_statement("task_waves", data_dir), "id_task", "wave"))
    sprint_by_task = {}
    team_load = Counter()
    expected = []
    for wave in sorted(set(waves.values())):
        for sprint, task in sorted(
            (get_earliest_sprint(task), task) for task in waves if waves[task] == wave
        ):
            team = teams.get(task.partition("_")[0])
            while team is not None and team_load[team, sprint] == capacity:
                sprint += 1
            sprint_by_task[task] = sprint
            team_load[team, sprint] += 1
            expected.append((task, team, sprint))

    monkeypatch.setattr(scheduling, "LARGE_TEAM_TASKS", large_team_tasks)
    assert tuples(planning.sprint_schedule(spark, data_dir, capacity)) == sorted(
        expected
    )


def test_repair_matches_hand_computed_results(spark, tmp_path, output):
    status_log = [
        ("CRM_s", "committed"),
        ("crm_s", " Done"),
        (" 2-P", "READY"),
        ("1 0p", "done"),
        (None, "Done"),
        ("3_p", "blocked"),
    ]
    products = {"1": "CRM", "2": "CRM| crm |HR", "3": "C-RM", "10": None, "1_0": None}
    tables = {
        "task_template": [("s", None, "SOURCE", []), ("p", None, "PRODUCT", ["s"])],
        "product_catalog": [
            (product_id, None, None, sources)
            for product_id, sources in products.items()
        ],
        "status_updates": [
            (*update, 1, row_seq) for row_seq, update in enumerate(status_log)
        ]
        * 2,
    }
    workspace = Workspace(spark, datasets.write(tables, tmp_path))
    assert tuples(repair_inputs(workspace.progress, output)) == [
        ("10_p", "10", "waiting", "waiting", 0),
        ("1_0_p", "1_0", "waiting", "waiting", 0),
        ("1_p", "1", "waiting", "ready", 0),
        ("2_p", "2", "waiting", "ready", 1),
        ("3_p", "3", "blocked", "blocked", 0),
        ("CRM_s", "CRM", "committed", "done", 1),
        ("HR_s", "HR", "waiting", "waiting", 0),
    ]
    catalog = output.read("product_catalog")
    updates = output.read("status_updates")
    assert (catalog.dtypes, updates.dtypes) == (
        workspace.catalog.dtypes,
        workspace.updates.dtypes,
    )
    sources_by_product = dict(tuples(catalog, "id_product", "source_systems"))
    assert sources_by_product == products | {"2": "CRM| CRM |HR", "3": "CRM"}
    assert updates.count() == 12
    assert tuples(output.read("corrections"), "field", "old_value", "new_value") == [
        ("source_systems", "C-RM", "CRM"),
        ("source_systems", "crm", "CRM"),
        ("status", " Done", "done"),
        ("status", "Done", "done"),
        ("status", "READY", "ready"),
        ("task", " 2-P", "2_p"),
        ("task", "crm_s", "CRM_s"),
    ]
    assert set(tuples(output.read("quarantine/updates"), "task")) == {
        (None,),
        ("1 0p",),
    }


def test_repair_handles_duplicate_and_null_sequence_numbers(spark, tmp_path, output):
    # These malformed updates are synthetic test data.
    status_log = [
        ("1_p", "\u3000done", 1, 1),
        ("1_p", "ready", 1, 1),
        ("2_p", "Done", 1, 2),
        ("2_p", "committed", 1, 2),
        ("3_p", "blocked", 1, 2),
        ("3_p", None, 1, 3),
        ("4_p", "DONE", None, None),
        ("5-P", "done", 1, 4),
        ("5_p", "committed", 1, 5),
        ("", "Done", 1, None),
        (None, None, 1, 6),
    ]
    tables = {
        "task_template": [("p", None, "PRODUCT", [])],
        "product_catalog": [
            (product_id, None, None, None) for product_id in (*"123455", None)
        ],
        "status_updates": status_log * 2,
    }
    workspace = Workspace(spark, datasets.write(tables, tmp_path))
    assert tuples(repair_inputs(workspace.progress, output)) == [
        ("1_p", "1", "\u3000done", "ready", 1),
        ("2_p", "2", "committed", "done", 1),
        ("3_p", "3", "waiting", "waiting", 1),
        ("4_p", "4", "DONE", "done", 0),
        ("5_p", "5", "committed", "committed", 1),
    ]
    quarantined = tuples(output.read("quarantine/updates"), "task", "status")
    assert quarantined == [(None, None), (None, None), ("", "done"), ("", "done")]


def test_repair_is_idempotent(odd, output):
    first_run = tuples(repair_inputs(odd.progress, output), "id_task", "new_status")
    plan = Plan(output.read("product_catalog"), odd.template)
    second_run = repair_inputs(
        Progress(plan, output.read("status_updates")), output / "again"
    )
    assert tuples(second_run, "id_task", "new_status") == first_run
    assert not output.read("corrections").isEmpty()
    assert output.read("again/corrections").isEmpty()


def test_custom_fields_propagate_to_every_task(spark, tmp_path, output):
    custom_json = """[
        {"id_task": 1, "type_task": "SOURCE", "name": "not custom", "a/b~": 1, "a/b~": "\\u00e9",
         "estimate": {"days": 2.50, "big": 123456789012345678901, "by": [true, null, [], {}]}},
        {"id_task": "p", "type_task": "PRODUCT", "depends_on": [1]}]"""
    minimal_json = '[{"id_task": 1, "type_task": "SOURCE"}]'
    invalid_json = '[{"x": 1}]'
    texts = enumerate(
        [custom_json.replace("days", "hours"), custom_json, minimal_json, invalid_json]
    )
    template_files = datasets.create_df(
        spark, "template_files", [(i, "", text) for i, text in texts]
    )
    products = [("7", None, None, "A")] * 2
    catalog = datasets.create_df(spark, "product_catalog", products)
    expected = [
        (1, "7_p", "", None),
        (1, "A_1", "/a~1b~0", "é"),
        (1, "A_1", "/estimate/big", "123456789012345678901"),
        (1, "A_1", "/estimate/by/0", "true"),
        (1, "A_1", "/estimate/by/1", None),
        (1, "A_1", "/estimate/by/2", "[]"),
        (1, "A_1", "/estimate/by/3", "{}"),
        (1, "A_1", "/estimate/days", "2.50"),
    ]
    columns = ("template_id", "id_task", "field", "value")
    assert (
        tuples(write_custom_fields(template_files, catalog, output), *columns)
        == expected
    )
    written_fields = dict(
        tuples(output.read("vertices").selectExpr("name", "to_json(custom_fields)"))
    )
    assert (
        json.loads(written_fields["A_1"])["estimate"]
        == json.loads(custom_json)[0]["estimate"]
    )
    for invalid_or_missing_id in (3, 4):
        with pytest.raises(InputError, match="missing or has findings"):
            write_custom_fields(template_files, catalog, output, invalid_or_missing_id)

    (tmp_path / "steps.json").write_text(custom_json)
    data_dir = datasets.write({"product_catalog": products}, tmp_path)
    from_file_df = drafts.task_custom_fields(
        spark, data_dir, path=str(tmp_path / "steps.json")
    )
    assert tuples(from_file_df, *columns) == expected
