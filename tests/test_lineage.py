"""Test lineage computed from template routes against a full graph traversal."""

import random
from collections import deque

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutover import Direction, Plan, Step, Template, Workspace
from cutover.operators import impact
from cutover.plans.routes import Place, Routes
from cutover.queries import graphs, planning
from tests import datasets
from tests.support import assert_tables_equal, run_sql_statement, tuples

IDS = "abcdef"
TEMPLATES = st.tuples(
    *(
        st.builds(
            Step,
            st.just(step_id),
            st.none(),
            st.sampled_from(["SOURCE", "PRODUCT"]),
            st.lists(st.sampled_from(IDS), max_size=2).map(tuple),
        )
        for step_id in IDS
    )
)
LINKS = st.sets(st.tuples(st.integers(0, 4), st.integers(0, 4)), max_size=9)


def compute_distances(edges, start) -> dict:
    distances, queue = {start: 0}, deque([start])
    while queue:
        vertex = queue.popleft()
        for neighbor in [
            dst for src, dst in edges if src == vertex and dst not in distances
        ]:
            distances[neighbor] = distances[vertex] + 1
            queue.append(neighbor)
    return distances


@settings(max_examples=150, deadline=None, database=None)
@given(TEMPLATES, LINKS, st.sampled_from(Direction))
def test_routes_match_shortest_paths_in_expanded_graph(steps, links, direction):
    adjacent = {(("SOURCE", source), ("PRODUCT", product)) for source, product in links}
    adjacent |= {(dst, src) for src, dst in adjacent}
    owners = {src for src, _ in adjacent} | {("PRODUCT", "without sources")}
    step_types = {step.id: step.type_task for step in steps}
    tasks = [
        (owner, step)
        for owner in owners
        for step in steps
        if step.type_task == owner[0]
    ]
    edges = {
        ((other, prerequisite), (owner, step.id))
        for owner, step in tasks
        for prerequisite in step.depends_on
        for other in owners
        if other[0] == step_types[prerequisite]
        and (other == owner or (owner, other) in adjacent)
    }
    for owner, step in tasks:
        endpoints = (owner, None), (owner, step.id)
        edges.add(endpoints if owner[0] == "SOURCE" else endpoints[::-1])
    if direction is Direction.UPSTREAM:
        edges = {(dst, src) for src, dst in edges}

    routes = Routes(Template(steps), direction)
    for owner, step in [
        *((owner, None) for owner in owners),
        *((o, s.id) for o, s in tasks),
    ]:
        owner_distances = compute_distances(adjacent, owner)
        assert compute_distances(edges, (owner, step)) == {
            (other, vertex.step): hops
            for other, distance in owner_distances.items()
            for vertex, hops in routes.hops(
                Place(owner[0], step), distance, len(owner_distances) > 1
            ).items()
        }


@pytest.mark.parametrize("seed", range(3))
def test_queries_match_sql_for_random_template(spark, tmp_path, seed):
    rng = random.Random(seed)
    template = [
        (
            step,
            None,
            ["SOURCE", "PRODUCT"][i % 2],
            rng.choices(IDS[: i + seed], k=min(i, 2)),
        )
        for i, step in enumerate(IDS)
    ]
    data_dir = datasets.write(datasets.generate_dirty_tables(template, seed), tmp_path)
    lineage_queries = (
        graphs.product_upstream,
        graphs.source_downstream,
        graphs.task_impact,
    )
    for query in (
        *lineage_queries,
        planning.task_waves,
        planning.critical_path,
        planning.root_blockers,
    ):
        assert_tables_equal(
            query(spark, data_dir), run_sql_statement(query.__name__, data_dir)
        )


def test_queries_match_sql_for_deep_template_with_diamond_dependencies(spark, tmp_path):
    template = [
        (
            str(i),
            None,
            "PRODUCT" if 60 <= i < 120 else "SOURCE",
            [str(i - 1), str(i - 2)],
        )
        for i in range(160)
    ]
    data_dir = datasets.write({**datasets.small(), "task_template": template}, tmp_path)
    for query in (
        planning.task_waves,
        planning.critical_path,
        graphs.source_downstream,
    ):
        assert_tables_equal(
            query(spark, data_dir), run_sql_statement(query.__name__, data_dir)
        )


@pytest.mark.parametrize("large_set", [0, 3])
def test_impact_through_hubs_is_exact(spark, tmp_path, large_set):
    alternating_template = [
        ("s1", None, "SOURCE", []),
        ("p1", None, "PRODUCT", ["s1"]),
        ("s2", None, "SOURCE", ["p1"]),
        ("p2", None, "PRODUCT", []),
        ("s3", None, "SOURCE", ["p2"]),
        ("p3", None, "PRODUCT", ["s3"]),
        ("p4", None, "PRODUCT", ["s2"]),
        ("s4", None, "SOURCE", ["p4"]),
    ]
    data_dir = datasets.write(
        {**datasets.odd(), "task_template": alternating_template}, tmp_path
    )
    impact_df = impact.task_impact(Workspace(spark, data_dir).plan, large_set)
    assert_tables_equal(impact_df, run_sql_statement("task_impact", data_dir))


def test_impact_avoids_pair_explosion_on_large_hub(spark, monkeypatch):
    def materialize_and_count(df, pass_no):
        materialized_df = materialize_pass(df, pass_no)
        row_counts.append(materialized_df.count())
        return materialized_df

    n = 30_000
    row_counts = []
    materialize_pass = impact.materialize_pass
    monkeypatch.setattr(impact, "materialize_pass", materialize_and_count)
    catalog = spark.range(n).selectExpr(
        "id AS id_product",
        "'' AS name_product",
        "'' AS status_product",
        "'HUB|S' || id AS source_systems",
    )
    steps = [
        Step(str(i), None, ("SOURCE", "PRODUCT")[i % 2], (str(i - 1),))
        for i in range(5)
    ]
    impact_df = impact.task_impact(Plan(catalog, Template(steps)))
    assert tuples(impact_df.filter("id_task IN ('S7_0', '7_1')")) == [
        ("7_1", 2 + n + (n + 1), n, n + 1),
        ("S7_0", 1 + 2 + n + (n + 1), n, n + 1),
    ]
    assert max(row_counts) <= 3 * n
