"""Count each task's downstream dependents without enumerating them.

The steps a task reaches at another owner depend only on its own step and that owner's distance
(see ``cutover.plans.routes``), so counting the owners at each distance is sufficient.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import explode_lookup
from cutover.functions.joins import splittable_join, tiled_join, union_all
from cutover.functions.sets import LARGE_SET_THRESHOLD, sizes_with_large_sets
from cutover.operators.groups import independent_groups
from cutover.plans.plan import OWNER_KEY, Plan, task_id
from cutover.plans.routes import Place, Routes, owner_type_at_distance
from cutover.plans.template import Direction
from cutover.session import run_concurrently
from cutover.storage.scratch import materialize, materialize_pass
from cutover.vocabulary import OWNER_TYPES, PRODUCT, SOURCE


def task_impact(plan: Plan, large_set: int = LARGE_SET_THRESHOLD) -> DataFrame:
    """Count each task's transitive dependents and the products and sources involved."""
    plan = plan.materialized
    plan.require_distinct_ids()
    routes = Routes(plan.template, Direction.DOWNSTREAM)
    starts = [Place(step.type_task, step.id) for step in plan.template.task_steps]
    is_unbounded = any(routes.hops(start, routes.horizon(start)) for start in starts)
    groups = materialize(independent_groups(plan)) if is_unbounded else None
    jobs = (
        partial(_compute_impact_by_type, plan, owner_type, routes, groups, large_set)
        for owner_type in OWNER_TYPES
    )
    return union_all(run_concurrently(plan.spark, *jobs))


def _compute_impact_by_type(
    plan: Plan,
    owner_type: str,
    routes: Routes,
    groups: DataFrame | None,
    large_set: int,
) -> DataFrame:
    starts = [Place(owner_type, step.id) for step in plan.template.steps_of(owner_type)]
    horizon = max([2, *map(routes.horizon, starts)])
    owners, sizes = _count_owners_by_distance(plan, owner_type, horizon, large_set)
    if groups is not None:
        # Past the horizon, distance is irrelevant: treat the rest of the group as one level per type.
        members = groups.filter(F.col("type") == owner_type).withColumnRenamed(
            "name", "worked_on"
        )
        owners = owners.join(members, "worked_on")
        totals = {SOURCE: F.col("n_sources"), PRODUCT: F.col("n_products")}
        sizes += [
            totals[owner_type_at_distance(owner_type, distance)]
            - sum(sizes[distance % 2 :: 2])
            for distance in (horizon, horizon + 1)
        ]

    def count_steps(start: Place, distance: int, linked: bool) -> int:
        return sum(
            vertex.step is not None for vertex in routes.hops(start, distance, linked)
        )

    step_counts = {
        name: [
            (
                start.step,
                [
                    count_steps(start, distance, linked)
                    for distance in range(len(sizes))
                ],
            )
            for start in starts
        ]
        for name, linked in (("linked", True), ("unlinked", False))
    }
    levels = [(size, F.col("n_steps")[distance]) for distance, size in enumerate(sizes)]

    def count_owners(target_type: str) -> Column:
        target_levels = levels[target_type != owner_type :: 2]
        return sum(
            F.when(n_steps > 0, size).otherwise(0) for size, n_steps in target_levels
        )

    lookup_key = F.when(F.col("n_links") > 0, "linked").otherwise("unlinked")
    return explode_lookup(
        owners, lookup_key, step_counts, step="string", n_steps="array<bigint>"
    ).select(
        task_id("worked_on", "step").alias("id_task"),
        (sum(size * n_steps for size, n_steps in levels) - 1).alias("n_tasks"),
        count_owners(PRODUCT).alias("n_products"),
        count_owners(SOURCE).alias("n_sources"),
    )


def _count_owners_by_distance(
    plan: Plan, owner_type: str, horizon: int, large_set: int
) -> tuple[DataFrame, list[Column]]:
    """Return the owners of a type and an owner count column for each distance below ``horizon``."""
    owners = plan.owners_of_type(owner_type)
    cumulative_sizes = [F.lit(1).cast("bigint"), F.col("n_links")]
    sizes = list(cumulative_sizes)
    for distance, counts in enumerate(
        _count_reachable_owners(plan, owner_type, horizon, large_set), 2
    ):
        column = f"n_within_{distance}"
        owners = owners.join(counts.toDF("worked_on", column), "worked_on", "left")
        cumulative_sizes.append(F.col(column))
        sizes.append(
            F.zeroifnull(cumulative_sizes[distance] - cumulative_sizes[distance - 2])
        )
    return owners, sizes


def _count_reachable_owners(
    plan: Plan, owner_type: str, horizon: int, large_set: int
) -> list[DataFrame]:
    """Count the owners reachable from each owner, for each walk length from 2 to ``horizon - 1``.

    Links are undirected, so a walk of length d can end at distance d, d - 2, d - 4, and so on.
    Expansion stops at a *hub*, an owner with more than ``large_set`` links. The set reachable
    from a hub is computed once and shared by all owners that reach that hub.
    """
    hubs = plan.owners.filter(F.col("n_links") > large_set).select(*OWNER_KEY)

    def filter_by_type(df: DataFrame, distance: int) -> DataFrame:
        matches_type = F.col("type_task") == owner_type_at_distance(
            owner_type, distance
        )
        return (
            df.filter(matches_type)
            .drop("type_task")
            .withColumnRenamed("worked_on", "member")
        )

    def expand_frontier(frontier: DataFrame, distance: int) -> DataFrame:
        degrees = filter_by_type(plan.owners, distance).withColumnRenamed(
            "n_links", "n_rows"
        )
        joined = tiled_join(
            frontier, filter_by_type(plan.neighbours, distance), ["member"], degrees
        )
        next_frontier = joined.withColumn("member", F.col("neighbour")).select(
            frontier.columns
        )
        return materialize_pass(next_frontier.distinct(), distance + 1)

    frontier = filter_by_type(plan.owners, 0).select(
        F.col("member").alias("holder"), "member"
    )
    reached_hubs = []
    hub_frontiers = []
    count_jobs = []
    for distance in range(horizon - 1 if horizon > 2 else 0):
        level_hubs = filter_by_type(hubs, distance).withColumn(
            "set", F.concat(F.lit(f"{distance}/"), "member")
        )
        reached_hubs.append(
            splittable_join(frontier, level_hubs, ["member"]).select("holder", "set")
        )
        frontier, *hub_frontiers = run_concurrently(
            plan.spark,
            partial(
                expand_frontier,
                splittable_join(frontier, level_hubs, ["member"], "anti"),
                distance,
            ),
            partial(expand_frontier, union_all([level_hubs, *hub_frontiers]), distance),
        )
        count_jobs.append(
            partial(
                sizes_with_large_sets, frontier, union_all(reached_hubs), *hub_frontiers
            )
        )
    return run_concurrently(plan.spark, *count_jobs[1:])
