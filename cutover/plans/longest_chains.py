"""Compute the longest dependency chain of open tasks ending at each open task.

Propagating task by task would shuffle all dependencies once per level of depth. Instead, each
owner's tasks are packed into one row, so chains within an owner are computed without a shuffle.
Only dependencies between sources and products require a pass over the links.

Every chain length starts at infinity and is resolved once all its upstream chains are. Tasks
that remain unresolved are in or downstream of a cycle.
"""

from itertools import count, cycle
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import typed_literal, look_up
from cutover.functions.joins import splittable_join, union_all
from cutover.plans.plan import OWNER_KEY, Plan, task_id
from cutover.plans.template import Direction, Step
from cutover.storage.scratch import materialize, materialize_pass
from cutover.vocabulary import LIST_SEPARATOR, OTHER_OWNER_TYPE, OWNER_TYPES

# The longest chain ending at a task. The length is negated so that min() selects the longest.
_CHAIN_END_WITH_IDS_TYPE = (
    "struct<minus_length: double, id_task: string, chain: string>"
)


def compute_longest_chains(
    plan: Plan,
    tasks: DataFrame,
    owner_types: tuple[str, ...] = OWNER_TYPES,
    with_ids: bool = False,
) -> DataFrame:
    """Return ``id_task``, owner and ``length`` for the ``tasks`` that belong to ``owner_types``.

    ``tasks`` holds the owner, ``step`` and ``cost`` of every open task. ``length`` is the maximum
    total cost of a chain up to and including the task, or null if it is infinite. ``with_ids`` also
    populates ``chain``, breaking ties by the smallest predecessor id at each step.
    """
    propagator = ChainPropagator(plan, with_ids)
    return propagator.per_task(propagator.settle(tasks, owner_types))


class ChainPropagator:
    """Propagates chain lengths across owner rows with ``costs`` and ``ends`` array columns.

    Both arrays have one entry per step of the owner's type, in dependency order, null if done.
    Without ``with_ids``, a chain end is a plain length, which Spark aggregates without sorting.
    """

    def __init__(self, plan: Plan, with_ids: bool = False):
        self.plan = plan
        self.with_ids = with_ids
        self.end_type = _CHAIN_END_WITH_IDS_TYPE if with_ids else "double"
        unresolved_end = (
            F.struct(F.lit(-inf), F.lit(None), F.lit(None)) if with_ids else F.lit(inf)
        )
        self.endless = unresolved_end.cast(self.end_type)
        template = plan.template
        self.earlier = {
            step: template.adjacent(step, Direction.UPSTREAM)
            for step in template.task_steps
        }
        ordered_steps = template.in_order_of_work()
        self.steps = {
            owner_type: [step for step in ordered_steps if step.type_task == owner_type]
            for owner_type in OWNER_TYPES
        }

    def settle(
        self, tasks: DataFrame, owner_types: tuple[str, ...] = OWNER_TYPES
    ) -> dict[str, DataFrame]:
        """Iterate until ``ends`` converge and return the owner rows for each of ``owner_types``."""
        owners_by_type = self._start(tasks)
        n_unresolved = dict.fromkeys(OWNER_TYPES, inf)
        n_idle_passes = 0
        for pass_no, owner_type in zip(count(1), cycle(OWNER_TYPES)):
            prev_unresolved = n_unresolved[owner_type]
            if prev_unresolved:
                # Nothing is resolved before the first pass, so it skips the join to linked owners.
                linked_owners = (
                    owners_by_type[OTHER_OWNER_TYPE[owner_type]]
                    if pass_no > 1
                    else None
                )
                updated_owners = self._sweep(
                    owner_type,
                    self.with_linked_ends(
                        owner_type, owners_by_type[owner_type], linked_owners
                    ),
                )
                owners_by_type[owner_type] = materialize_pass(updated_owners, pass_no)
                task_lengths = self.per_task({owner_type: owners_by_type[owner_type]})
                n_unresolved[owner_type] = task_lengths.filter(
                    F.col("length").isNull()
                ).count()
            n_idle_passes = (
                n_idle_passes + 1 if n_unresolved[owner_type] == prev_unresolved else 0
            )
            if n_idle_passes == len(OWNER_TYPES) or not any(
                map(n_unresolved.get, owner_types)
            ):
                break
        return {owner_type: owners_by_type[owner_type] for owner_type in owner_types}

    def handed_over(self, owner_type: str) -> dict[Step, int]:
        """Map the linked owners' steps that this type depends on to their index in those rows."""
        prerequisites = {
            prerequisite
            for step in self.steps[owner_type]
            for prerequisite in self.earlier[step]
        }
        other_steps = self.steps[OTHER_OWNER_TYPE[owner_type]]
        return {
            step: slot for slot, step in enumerate(other_steps) if step in prerequisites
        }

    def places(self, owner_type: str) -> dict[Step, int]:
        """Map each step to its index in the concatenation of ``linked_ends`` and ``ends``."""
        steps = [*self.handed_over(owner_type), *self.steps[owner_type]]
        return {step: index for index, step in enumerate(steps)}

    def with_linked_ends(
        self, owner_type: str, owners: DataFrame, linked_owners: DataFrame | None
    ) -> DataFrame:
        """Add ``linked_ends``: the longest chain in ``linked_owners`` per cross-owner prerequisite.

        If ``linked_owners`` is None, all of these chains are treated as unresolved.
        """
        slots = self.handed_over(owner_type).values()
        if linked_owners is None or not slots:
            return owners.withColumn(
                "linked_ends", F.array_repeat(self.endless, len(slots))
            )
        end_columns = {f"end_{slot}": F.col("ends")[slot] for slot in slots}
        links = self.plan.neighbours.filter(F.col("type_task") != owner_type)
        longest_ends = (
            splittable_join(
                links, linked_owners.withColumns(end_columns), ["worked_on"]
            )
            .groupBy(F.col("neighbour").alias("worked_on"))
            .agg(
                F.array(*map(F.min if self.with_ids else F.max, end_columns)).alias(
                    "linked_ends"
                )
            )
        )
        null_ends = typed_literal([None] * len(slots), f"array<{self.end_type}>")
        joined = owners.join(longest_ends, "worked_on", "left")
        return joined.withColumn("linked_ends", F.coalesce("linked_ends", null_ends))

    def per_task(
        self, owners_by_type: dict[str, DataFrame], *extra_columns: str
    ) -> DataFrame:
        """Explode the owner rows in ``owners_by_type`` to one row per open task."""
        length = -F.col("end.minus_length") if self.with_ids else F.col("end")
        chain = F.col("end.chain") if self.with_ids else F.lit(None).cast("string")

        def explode_tasks(owner_type: str) -> DataFrame:
            step_id = typed_literal(
                [step.id for step in self.steps[owner_type]], "array<string>"
            )[F.col("pos")]
            exploded = owners_by_type[owner_type].select(
                *OWNER_KEY, *extra_columns, F.posexplode("ends").alias("pos", "end")
            )
            return exploded.filter(F.col("end").isNotNull()).select(
                task_id("worked_on", step_id).alias("id_task"),
                *OWNER_KEY,
                F.nullif(length, F.lit(inf)).alias("length"),
                chain.alias("chain"),
                *extra_columns,
            )

        return union_all(map(explode_tasks, owners_by_type))

    def _start(self, tasks: DataFrame) -> dict[str, DataFrame]:
        """Pivot open tasks to one row per owner, split by type, with all chains unresolved."""
        slot_by_step = {
            step.id: slot
            for steps in self.steps.values()
            for slot, step in enumerate(steps)
        }
        costs = [
            F.max(F.when(F.col("slot") == slot, F.col("cost").cast("double")))
            for slot in range(max(slot_by_step.values(), default=0) + 1)
        ]
        owners = materialize(
            tasks.withColumn("slot", look_up(F.col("step"), slot_by_step, "int"))
            .groupBy(*OWNER_KEY)
            .agg(F.array(*costs).alias("costs"))
        )
        initial_ends = F.transform(
            "costs", lambda cost: F.when(cost.isNotNull(), self.endless)
        )
        return {
            owner_type: owners.filter(F.col("type_task") == owner_type).withColumn(
                "ends", initial_ends
            )
            for owner_type in OWNER_TYPES
        }

    def _sweep(self, owner_type: str, owners: DataFrame) -> DataFrame:
        """Recompute all ``ends`` of ``owners``, given their ``linked_ends``."""
        steps = self.steps[owner_type]
        known_ends = F.concat("linked_ends", "ends")

        # New ends are appended to the known ones; each step reads its prerequisites' latest ends.
        step_indices = self.places(owner_type)
        n_known, step_specs = len(step_indices), []
        for slot, step in enumerate(steps):
            step_specs.append(
                {
                    "id": step.id,
                    "slot": slot,
                    "reads": [*map(step_indices.get, self.earlier[step])],
                }
            )
            step_indices[step] = n_known + slot
        ends = F.aggregate(
            typed_literal(
                step_specs, "array<struct<id: string, slot: int, reads: array<int>>>"
            ),
            F.slice(known_ends, 1, n_known),
            lambda acc, step: F.concat(acc, F.array(self._next_end(acc, step))),
        )
        return owners.select(
            *OWNER_KEY, "costs", F.slice(ends, n_known + 1, len(steps)).alias("ends")
        )

    def _next_end(self, ends: Column, step: Column) -> Column:
        prerequisite_ends = F.transform(step.reads, lambda index: ends[index])
        cost = F.col("costs")[step.slot]
        if not self.with_ids:
            return F.coalesce(F.array_max(prerequisite_ends), F.lit(0)) + cost
        longest = F.array_min(prerequisite_ends)
        id_task = task_id("worked_on", step.id)
        chain = F.concat_ws(LIST_SEPARATOR, longest.chain, id_task)
        end = F.struct(
            F.coalesce(longest.minus_length, F.lit(0)) - cost, id_task, chain
        )
        return F.when(cost.isNotNull(), end.cast(_CHAIN_END_WITH_IDS_TYPE))
