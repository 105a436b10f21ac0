"""Schedule open tasks into sprints, subject to a per-team capacity.

Iterating over sprints would take as many passes as the busiest team has sprints. Instead, a team
at capacity prioritizes earlier waves. By the time a wave is scheduled, the earliest sprint of each
of its tasks is known, as are the capacity slots that earlier waves have left free.

Each owner's tasks are packed into one row, whose ``ends`` array is initialized to their ``waves``
and overwritten with their sprints. Teams affect each other only through sources that depend on one
product and block another. Without those, one pass per owner type schedules all waves.
"""

from itertools import groupby
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.errors import InputError
from cutover.functions.constants import typed_literal
from cutover.functions.joins import broadcast_if_small, splittable_join, union_all
from cutover.functions.ordering import add_row_number
from cutover.functions.queues import schedule_waves
from cutover.operators.chains import compute_owner_waves
from cutover.plans.longest_chains import ChainPropagator
from cutover.plans.plan import OWNER_KEY, Plan, task_id
from cutover.plans.progress import Progress
from cutover.plans.template import Direction, Template
from cutover.storage.scratch import as_table, materialize
from cutover.vocabulary import PRODUCT, SOURCE

TEAM_CAPACITY = 20
# Teams that may have more tasks than this are scheduled in a distributed way across the cluster.
LARGE_TEAM_TASKS = 500_000
# All other teams are scheduled in batches of at most this many tasks on average.
BATCH_TASKS = 100_000

# Bin size for the range join of tasks to free slot ranges, which runs as an equi-join on blocks.
_QUEUE_POSITIONS_PER_BLOCK = 64


def build_sprint_schedule(
    progress: Progress, capacity: int = TEAM_CAPACITY
) -> DataFrame:
    """Return each open task with its team and ``sprint_no`` (null in or downstream of a cycle).

    A task is scheduled after all its open prerequisites, and is deferred further only while its
    team already has ``capacity`` tasks. Source tasks and products without a team have no limit.
    """
    if capacity < 1:
        raise InputError("capacity must be at least 1")
    plan = progress.plan
    owners = compute_owner_waves(progress)
    columns = (*OWNER_KEY, "scrum_team", F.col("ends").alias("waves"), "ends")
    teams = plan.teams.drop("type_task")
    products = owners[PRODUCT].join(teams, "worked_on", "left").select(*columns)
    sources = (
        owners[SOURCE]
        .withColumn("scrum_team", F.lit(None).cast("string"))
        .select(*columns)
    )

    propagator = ChainPropagator(plan)
    product_scheduler = _TeamQueueScheduler(
        propagator, PRODUCT, owners[PRODUCT].count(), capacity, _find_large_teams(plan)
    )
    source_scheduler = _TeamQueueScheduler(
        propagator, SOURCE, owners[SOURCE].count(), capacity
    )
    source_waves = _collect_waves(owners[SOURCE])
    for waves in _split_into_passes(plan.template, _collect_waves(owners[PRODUCT])):
        products = product_scheduler.place(products, sources, waves)
        if later_waves := [wave for wave in source_waves if wave > waves[0]]:
            sources = source_scheduler.place(sources, products, later_waves)
    tasks = propagator.per_task({SOURCE: sources, PRODUCT: products}, "scrum_team")
    return tasks.select(
        "id_task", "scrum_team", F.col("length").cast("int").alias("sprint_no")
    )


def _collect_waves(owners: DataFrame) -> list[int]:
    waves = owners.select(F.explode("ends").alias("wave")).filter(F.col("wave") < inf)
    return sorted(int(row.wave) for row in waves.distinct().collect())


def _split_into_passes(template: Template, waves: list[int]) -> list[list[int]]:
    """Split the product ``waves`` so that no product depends on another within a pass.

    Such a dependency goes through a source task, so it spans at least two waves.
    """
    downstream = Direction.DOWNSTREAM
    downstream_source_steps, stack = set(), template.steps_of(PRODUCT)
    while stack:
        successors = template.adjacent(stack.pop(), downstream)
        new_steps = {
            step for step in successors if step.type_task == SOURCE
        } - downstream_source_steps
        downstream_source_steps |= new_steps
        stack += new_steps
    has_cross_product_deps = any(
        template.across_links(step, downstream) for step in downstream_source_steps
    )
    passes = groupby(
        waves, lambda wave: (wave - 1) // 2 if has_cross_product_deps else 0
    )
    return [list(pass_waves) for _, pass_waves in passes]


def _find_large_teams(plan: Plan) -> DataFrame | None:
    """Return teams whose catalog row count implies they may exceed ``LARGE_TEAM_TASKS``, if any."""
    team_sizes = plan.catalog.dropna(subset="scrum_team").groupBy("scrum_team").count()
    n_tasks = F.col("count") * len(plan.template.task_steps)
    large_teams = broadcast_if_small(team_sizes.filter(n_tasks > LARGE_TEAM_TASKS))
    return None if large_teams.isEmpty() else large_teams


class _TeamQueueScheduler:
    """Assigns sprints to the tasks of one owner type."""

    def __init__(
        self,
        propagator: ChainPropagator,
        owner_type: str,
        n_owners: int,
        capacity: int,
        large_teams: DataFrame | None = None,
    ):
        self.sweeps = propagator
        self.owner_type = owner_type
        self.capacity = capacity
        self.large_teams = large_teams
        step_indices = propagator.places(owner_type)
        self.steps = [
            {
                "id": step.id,
                "slot": slot,
                "reads": [*map(step_indices.get, propagator.earlier[step])],
            }
            for slot, step in enumerate(propagator.steps[owner_type])
        ]
        # Use several batches per partition to keep partition sizes balanced.
        n_partitions = int(
            propagator.plan.spark.conf.get("spark.sql.shuffle.partitions")
        )
        self.n_batches = max(
            n_owners * len(step_indices) // BATCH_TASKS + 1, 4 * n_partitions
        )

    def place(
        self, owners: DataFrame, linked_owners: DataFrame, waves: list[int]
    ) -> DataFrame:
        """Return ``owners`` with ``waves`` scheduled, given the sprints of ``linked_owners``."""
        owners = self.sweeps.with_linked_ends(self.owner_type, owners, linked_owners)
        if self.large_teams is None:
            return self._in_batches(owners, waves)
        owners = as_table(owners, "owners")
        regular_owners, large_team_owners = (
            splittable_join(owners, self.large_teams, ["scrum_team"], how)
            for how in ("anti", "semi")
        )
        return union_all(
            [
                self._in_batches(regular_owners, waves),
                self._wave_by_wave(large_team_owners, waves),
            ]
        )

    def _in_batches(self, owners: DataFrame, waves: list[int]) -> DataFrame:
        """Schedule all ``waves`` with a single shuffle by co-locating each team's rows."""
        steps, capacity = self.steps, self.capacity
        batch_id = F.pmod(
            F.xxhash64(F.coalesce("scrum_team", "worked_on")), F.lit(self.n_batches)
        )
        scheduled = owners.groupBy(batch_id.alias("batch")).applyInArrow(
            lambda table: schedule_waves(table, steps, waves, capacity),
            owners.drop("linked_ends").schema,
        )
        return as_table(scheduled, "sprints")

    def _wave_by_wave(self, owners: DataFrame, waves: list[int]) -> DataFrame:
        """Schedule ``waves`` for teams of any size, at the cost of one pass per wave."""
        steps = typed_literal(
            self.steps, "array<struct<id: string, slot: int, reads: array<int>>>"
        )
        wave, sprint = (F.col(column)[F.col("slot")] for column in ("waves", "ends"))
        prerequisite_ends = F.transform(
            "reads", lambda index: F.concat("linked_ends", "ends")[index]
        )
        arrivals = (
            owners.select("*", F.inline(steps))
            .filter(wave < waves[0])
            .groupBy("scrum_team", sprint.cast("bigint").alias("available"))
            .agg(F.count("*").alias("n_all"))
        )
        for wave_no in waves:
            tasks = owners.select("*", F.inline(steps)).filter(wave == wave_no)
            id_task = task_id("worked_on", "id").alias("id_task")
            earliest_sprint = (
                (F.zeroifnull(F.array_max(prerequisite_ends)) + 1)
                .cast("bigint")
                .alias("available")
            )
            wave_tasks = materialize(
                tasks.select(
                    "worked_on", "slot", "scrum_team", id_task, earliest_sprint
                )
            )
            arrivals = materialize(_count_arrivals(arrivals, wave_tasks))
            sprint_by_slot = F.map_from_entries(
                F.collect_list(F.struct("slot", "sprint_no"))
            ).alias("new")
            scheduled = (
                _assign_slots(wave_tasks, arrivals, self.capacity)
                .groupBy("worked_on")
                .agg(sprint_by_slot)
            )
            ends = F.transform(
                "ends", lambda end, slot: F.coalesce(F.try_element_at("new", slot), end)
            )
            owners = owners.join(scheduled, "worked_on", "left").withColumn(
                "ends", ends
            )
            owners = as_table(owners.drop("new"), "sprints")
        return owners.drop("linked_ends")


def _count_arrivals(earlier: DataFrame, wave_tasks: DataFrame) -> DataFrame:
    """Count the tasks that become ``available`` per team and sprint. ``n_old`` excludes this wave
    and ``n_all`` includes it. Counts accumulate across waves, so each task is counted only once.
    """
    old_counts = earlier.withColumn("n_old", F.col("n_all"))
    new_counts = wave_tasks.withColumns({"n_old": F.lit(0), "n_all": F.lit(1)})
    sums = (F.sum(column).alias(column) for column in ("n_old", "n_all"))
    return (
        union_all([old_counts, new_counts])
        .groupBy("scrum_team", "available")
        .agg(*sums)
    )


def _assign_slots(
    wave_tasks: DataFrame, arrivals: DataFrame, capacity: int
) -> DataFrame:
    """Assign one wave's tasks to their teams' first free capacity slots, in queue order."""
    ranked_tasks = add_row_number(
        wave_tasks, ["scrum_team"], ["available", "id_task"], "turn"
    )
    blocks = F.sequence(_block_index("first_turn"), _block_index("last_turn"))
    free_ranges = _find_free_slot_ranges(arrivals, capacity).withColumn(
        "block", F.explode(blocks)
    )
    binned_tasks = ranked_tasks.withColumn("block", _block_index("turn"))
    return (
        splittable_join(binned_tasks, free_ranges, ["scrum_team", "block"])
        .filter(F.col("turn").between(F.col("first_turn"), F.col("last_turn")))
        .withColumn(
            "sprint_no", F.expr(f"(place + turn - first_turn) DIV {capacity:d} + 1")
        )
        .select(*wave_tasks.columns, "sprint_no")
    )


def _find_free_slot_ranges(arrivals: DataFrame, capacity: int) -> DataFrame:
    """Map new queue positions ``first_turn`` to ``last_turn`` to free slots starting at ``place``.

    A team's capacity slots are numbered consecutively across sprints. The set of occupied slots is
    independent of task order, so the new tasks get the slots that are occupied with them in the
    queue but free without them. The windows hold one row per team and sprint with arrivals.
    """
    arrivals = arrivals.withColumn(
        "opening", (F.col("available").cast("bigint") - 1) * capacity
    )
    team_window = Window.partitionBy("scrum_team").orderBy("available")
    for suffix in ("old", "all"):
        # A queue's end offset is its task count plus the slots left idle while it was empty.
        idle_slots = F.max(
            F.col("opening") - F.col("n_so_far") + F.col(f"n_{suffix}")
        ).over(team_window)
        arrivals = arrivals.withColumn(
            "n_so_far", F.sum(f"n_{suffix}").over(team_window)
        )
        arrivals = arrivals.withColumn(
            f"end_of_{suffix}", F.col("n_so_far") + idle_slots
        )
    n_free_slots = F.least("end_of_all", F.lead("opening").over(team_window)) - F.col(
        "end_of_old"
    )
    return (
        arrivals.withColumn("n_places", n_free_slots)
        .filter(F.col("n_places") > 0)
        .withColumn("last_turn", F.sum("n_places").over(team_window))
        .select(
            "scrum_team",
            F.col("end_of_old").alias("place"),
            (F.col("last_turn") - F.col("n_places") + 1).alias("first_turn"),
            "last_turn",
        )
    )


def _block_index(turn: str) -> Column:
    return F.expr(f"{turn} DIV {_QUEUE_POSITIONS_PER_BLOCK}")
