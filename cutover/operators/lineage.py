"""Transitive dependencies (upstream) and dependents (downstream) of a vertex.

All roots are traversed together, over the links rather than the tasks (see
``cutover.plans.routes``). If the template's dependencies cross from sources to products and back
once, upstream lineage needs no join and downstream lineage needs one, at any template length.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import explode_lookup, look_up
from cutover.functions.joins import (
    hint_if_small,
    splittable_join,
    tiled_join,
    union_all,
)
from cutover.functions.statuses import COUNT_COLUMNS, percentage, status_counts
from cutover.plans.graph import EDGE_KEY, VERTEX_KEY, Graph
from cutover.plans.plan import OWNER_KEY, Plan, task_id
from cutover.plans.progress import Progress
from cutover.plans.routes import Place, Routes, owner_type_at_distance
from cutover.plans.template import Direction
from cutover.storage.scratch import materialize, materialize_pass
from cutover.vocabulary import OTHER_OWNER_TYPE, PRODUCT, SOURCE, TASK

# If a requested name matches several vertices, the type with the lowest value takes precedence.
NAME_PRECEDENCE = {SOURCE: 1, PRODUCT: 2, TASK: 3}


class _ReachableOwners(NamedTuple):
    """Owners reachable from each ``root``, with a ``route`` key to the template vertices reached."""

    owners: DataFrame
    routes: dict[str, dict[Place, int]]


def find_product_upstream(plan: Plan) -> DataFrame:
    """Return each product's upstream vertices, including itself, with the minimum ``hops``."""
    reach = _traverse_from_all_owners(plan, PRODUCT, Direction.UPSTREAM)
    return _expand_to_vertices(reach).withColumnRenamed("root", "id_product")


def source_downstream(plan: Plan) -> DataFrame:
    """Return each source's downstream vertices, including itself, with the minimum ``hops``."""
    reach = _traverse_from_all_owners(plan.materialized, SOURCE, Direction.DOWNSTREAM)
    return _expand_to_vertices(reach).withColumnRenamed("root", "source")


def compute_product_progress(progress: Progress) -> DataFrame:
    """Return status counts per product, covering its own tasks and all their dependencies.

    Tasks are pre-aggregated per owner, so only the counts are joined across the links.
    """
    reach = _traverse_from_all_owners(progress.plan, PRODUCT, Direction.UPSTREAM)
    routes_by_step = {}
    for route, vertices in reach.routes.items():
        for vertex in vertices:
            if vertex.step is not None:
                routes_by_step.setdefault(vertex.step, []).append((route,))
    counts = (
        explode_lookup(progress.tasks, F.col("step"), routes_by_step, route="string")
        .groupBy("route", "worked_on")
        .agg(*status_counts())
    )
    source_routes = [
        route for route, vertices in reach.routes.items() if Place(SOURCE) in vertices
    ]
    return (
        splittable_join(reach.owners, counts, ["route", "worked_on"], "left")
        .groupBy(F.col("root").alias("id_product"))
        .agg(
            F.count_if(F.col("route").isin(source_routes)).alias("n_sources"),
            *(F.zeroifnull(F.sum(column)).alias(column) for column in COUNT_COLUMNS),
        )
        .withColumn("pct_done", percentage("n_done", "n_tasks"))
    )


def find_roots(plan: Plan, names: DataFrame) -> DataFrame:
    """Resolve each distinct ``root`` name to a vertex, dropping unmatched names."""
    owners = plan.owners.select(
        F.col("worked_on").alias("root"),
        F.col("type_task").alias("type"),
        *OWNER_KEY,
        "n_links",
    )
    plan.require_distinct_ids()
    requested = materialize(names.select("root").distinct())
    # A task ID encodes its owner, so there is no need to generate other owners' tasks.
    task_keys = plan.locate(requested.withColumn("id_task", F.col("root"))).dropna(
        subset="step"
    )
    tasks = splittable_join(plan.owners, hint_if_small(task_keys), OWNER_KEY).select(
        "root", F.lit(TASK).alias("type"), *OWNER_KEY, "n_links", "step"
    )
    best_match = F.min_by(
        F.struct(*OWNER_KEY, "n_links", "step"), look_up(F.col("type"), NAME_PRECEDENCE)
    )
    return materialize(
        union_all([owners.join(hint_if_small(requested), "root", "semi"), tasks])
        .groupBy("root")
        .agg(best_match.alias("meant"))
        .select("root", "meant.*")
    )


def find_reachable_vertices(
    plan: Plan, roots: DataFrame, direction: Direction, with_owner: bool = False
) -> DataFrame:
    """Return ``(root, type, name, hops)`` for each ``find_roots`` root and every vertex it reaches.

    ``with_owner`` adds ``worked_on``: the name of a task's owner, or of the owner itself.
    """
    # Safe to collect: at most one row per template step, plus the two owner types.
    starts = [
        Place(*row) for row in roots.select("type_task", "step").distinct().collect()
    ]
    reach = _traverse_from_roots(plan, roots, starts, Routes(plan.template, direction))
    return (
        _expand_to_vertices(reach, "worked_on")
        if with_owner
        else _expand_to_vertices(reach)
    )


def build_subgraphs(graph: Graph, members: DataFrame, direction: Direction) -> Graph:
    """Build the subgraph induced by the vertices each ``root`` reaches in ``direction``.

    Any edge followed from a member in that direction ends at another member, so one join finds
    all edges. ``members`` is read more than once and must be cheap to re-read.
    """
    members = hint_if_small(members)
    join_endpoint = "source" if direction is Direction.DOWNSTREAM else "target"
    return Graph(
        splittable_join(graph.vertices, members, VERTEX_KEY),
        graph.edges_at(join_endpoint, members).select("root", *EDGE_KEY),
    )


def _all_owners_as_roots(plan: Plan, owner_type: str) -> tuple[DataFrame, DataFrame]:
    """Return all owners of a type as roots, plus their neighbours, without a join."""
    root_columns = {"root": F.col("worked_on"), "start": F.lit(owner_type)}
    roots = plan.owners_of_type(owner_type).withColumns(root_columns)
    links = plan.neighbours.filter(F.col("type_task") == owner_type).withColumns(
        root_columns
    )
    return roots, _select_neighbours(links)


def _traverse_from_all_owners(
    plan: Plan, owner_type: str, direction: Direction
) -> _ReachableOwners:
    plan.require_distinct_ids()
    roots, neighbours = _all_owners_as_roots(plan, owner_type)
    roots = roots.withColumn("step", F.lit(None).cast("string"))
    return _traverse_from_roots(
        plan, roots, [Place(owner_type)], Routes(plan.template, direction), neighbours
    )


def _traverse_from_roots(
    plan: Plan,
    roots: DataFrame,
    starts: Sequence[Place],
    routes: Routes,
    neighbours: DataFrame | None = None,
) -> _ReachableOwners:
    """Run a breadth-first search over owners from each root, as far as the template's routes go."""
    roots = roots.withColumn("start", F.concat_ws("/", "type_task", "step"))
    level_label = F.when(F.col("n_links") > 0, "0").otherwise("unlinked")
    levels = [_with_route(roots, level_label)]
    route_table = {f"0/{_key(start)}": routes.hops(start, 0) for start in starts}
    route_table |= {
        f"unlinked/{_key(start)}": routes.hops(start, 0, linked=False)
        for start in starts
    }

    prev_frontier = None
    frontier = roots.select("root", "start", *OWNER_KEY)
    for distance in count(1):
        starts = [start for start in starts if routes.hops(start, distance)]
        if not starts or (distance > 2 and frontier.isEmpty()):
            break
        if distance == 1 and neighbours is not None:
            next_frontier = neighbours
        else:
            is_active = F.col("start").isin([_key(start) for start in starts])
            frontier_types = {
                owner_type_at_distance(start.owner_type, distance - 1)
                for start in starts
            }
            next_frontier = _next_frontier(
                plan, frontier.filter(is_active), frontier_types, prev_frontier
            )
            if any(routes.hops(start, distance + 1) for start in starts):
                next_frontier = materialize_pass(next_frontier, distance)
        prev_frontier, frontier = frontier, next_frontier
        levels.append(_with_route(frontier, F.lit(str(distance))))
        route_table |= {
            f"{distance}/{_key(start)}": routes.hops(start, distance)
            for start in starts
        }
    return _ReachableOwners(union_all(levels), route_table)


def _next_frontier(
    plan: Plan,
    frontier: DataFrame,
    owner_types: set[str],
    prev_frontier: DataFrame | None,
) -> DataFrame:
    """Return unvisited neighbours. The graph is bipartite, so any visited are in ``prev_frontier``."""
    matches_type = F.col("type_task").isin(*sorted(owner_types))
    degrees = plan.owners.filter(matches_type).select(
        *OWNER_KEY, F.col("n_links").alias("n_rows")
    )
    adjacent = _select_neighbours(
        tiled_join(frontier, plan.neighbours.filter(matches_type), OWNER_KEY, degrees)
    )
    if prev_frontier is None:
        return adjacent
    flagged_dfs = [
        adjacent,
        prev_frontier.select(*adjacent.columns, F.lit(True).alias("seen")),
    ]
    deduplicated = (
        union_all(flagged_dfs)
        .groupBy(adjacent.columns)
        .agg(F.max("seen").alias("seen"))
    )
    return deduplicated.filter(F.col("seen").isNull()).drop("seen")


def _select_neighbours(links: DataFrame) -> DataFrame:
    neighbour_type = look_up(F.col("type_task"), OTHER_OWNER_TYPE)
    return links.select(
        "root",
        "start",
        neighbour_type.alias("type_task"),
        F.col("neighbour").alias("worked_on"),
    )


def _key(start: Place) -> str:
    return "/".join(part for part in start if part is not None)


def _with_route(frontier: DataFrame, level_label: Column) -> DataFrame:
    return frontier.select(
        "root", "worked_on", F.concat_ws("/", level_label, "start").alias("route")
    )


def _expand_to_vertices(reach: _ReachableOwners, *extra_columns: str) -> DataFrame:
    vertices_by_route = {
        route: [(*vertex, hops) for vertex, hops in vertices.items()]
        for route, vertices in reach.routes.items()
    }
    fields = {"owner_type": "string", "step": "string", "hops": "int"}
    return explode_lookup(
        reach.owners, F.col("route"), vertices_by_route, **fields
    ).select(
        "root",
        F.nvl2("step", F.lit(TASK), "owner_type").alias("type"),
        F.coalesce(task_id("worked_on", "step"), "worked_on").alias("name"),
        "hops",
        *extra_columns,
    )
