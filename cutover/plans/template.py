"""The task template: the steps that every source and every product goes through."""

import hashlib
import json
from collections import Counter
from collections.abc import Iterable
from dataclasses import astuple, dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from cutover.errors import InputError
from cutover.functions.constants import create_literal_df
from cutover.sources.schemas import TEMPLATE
from cutover.sources.step_fields import extract_custom_fields
from cutover.vocabulary import OWNER_TYPES

# Templates are hand-written configuration, so a larger input is most likely the wrong table.
MAX_STEPS = 10_000


class Direction(Enum):
    """Traversal direction: towards prerequisites (upstream) or dependents (downstream)."""

    UPSTREAM = "upstream"
    DOWNSTREAM = "downstream"


@dataclass(frozen=True)
class Step:
    """A template entry. ``type_task`` specifies whether it applies to sources or products."""

    id: str
    description: str | None
    type_task: str | None
    depends_on: tuple[str, ...] = ()

    @property
    def suffix(self) -> str:
        """The suffix appended to an owner id to form the task id for this step."""
        return f"_{self.id}"


class Template:
    """A set of steps and the dependencies between them.

    ``steps`` holds all steps as defined. Only ``task_steps``, those with a known type, generate
    tasks; dependencies on other or undefined steps are ignored. Cycles are allowed.

    ``custom_fields`` is a DataFrame of each ``step`` and a VARIANT of its additional attributes.
    It can be arbitrarily large and is never collected to the driver.
    """

    def __init__(self, steps: Iterable[Step], custom_fields: DataFrame | None = None):
        self.steps = tuple(steps)
        self.custom_fields = custom_fields
        id_counts = Counter(step.id for step in self.steps)
        invalid_ids = [
            step_id
            for step_id, count in id_counts.items()
            if step_id is None or count > 1
        ]
        if invalid_ids:
            raise InputError(
                f"the template has missing or repeated step ids: {invalid_ids}"
            )
        self.task_steps = tuple(
            step for step in self.steps if step.type_task in OWNER_TYPES
        )

        steps_by_id = {step.id: step for step in self.task_steps}
        self._adjacent = {
            (step_id, direction): []
            for step_id in steps_by_id
            for direction in Direction
        }
        for step in self.task_steps:
            for prerequisite_id in sorted(steps_by_id.keys() & step.depends_on):
                self._adjacent[step.id, Direction.UPSTREAM].append(
                    steps_by_id[prerequisite_id]
                )
                self._adjacent[prerequisite_id, Direction.DOWNSTREAM].append(step)

    @classmethod
    def from_table(cls, table: DataFrame) -> "Template":
        """Load a template from a DataFrame, validating its schema and row count.

        Extra columns become the steps' custom fields.
        """
        table = TEMPLATE.conform(table)
        rows = table.select(*TEMPLATE.columns).take(MAX_STEPS + 1)
        if len(rows) > MAX_STEPS:
            raise InputError(f"a template may have at most {MAX_STEPS} steps")
        steps = (
            Step(
                row.id_task,
                row.description,
                row.type_task,
                tuple(
                    step_id for step_id in row.depends_on or () if step_id is not None
                ),
            )
            for row in rows
        )
        return cls(steps, extract_custom_fields(table))

    @property
    def digest(self) -> str:
        """A short hash of the steps, independent of their order."""
        steps_json = json.dumps(sorted(map(astuple, self.steps)))
        return hashlib.sha256(steps_json.encode()).hexdigest()[:16]

    def to_table(self, spark: SparkSession, custom_fields: bool = False) -> DataFrame:
        """Convert the steps to a DataFrame, optionally including their ``custom_fields``."""
        steps = create_literal_df(spark, map(astuple, self.steps), **TEMPLATE.columns)
        if not custom_fields or self.custom_fields is None:
            return steps
        fields = self.custom_fields.withColumnRenamed("step", "id_task")
        return steps.join(fields, "id_task", "left")

    def steps_of(self, owner_type: str) -> list[Step]:
        """Return the steps that apply to the given owner type."""
        return [step for step in self.task_steps if step.type_task == owner_type]

    def adjacent(self, step: Step, direction: Direction) -> list[Step]:
        """Return the direct prerequisites (upstream) or dependents (downstream) of a task step."""
        return self._adjacent[step.id, direction]

    def within_owner(self, step: Step, direction: Direction) -> list[Step]:
        """Return the adjacent steps that belong to the same owner."""
        adjacent = self.adjacent(step, direction)
        return [other for other in adjacent if other.type_task == step.type_task]

    def across_links(self, step: Step, direction: Direction) -> list[Step]:
        """Return the adjacent steps that belong to linked owners."""
        adjacent = self.adjacent(step, direction)
        return [other for other in adjacent if other.type_task != step.type_task]

    def in_order_of_work(self) -> list[Step]:
        """Return the task steps in topological order, ignoring dependencies that close a cycle."""
        order = []
        visited = set()
        stack = [(None, iter(self.task_steps))]
        while stack:
            step = next((step for step in stack[-1][1] if step not in visited), None)
            if step is None:
                order.append(stack.pop()[0])
            else:
                visited.add(step)
                stack.append((step, iter(self.adjacent(step, Direction.UPSTREAM))))
        return order[:-1]

    def undefined_steps(self) -> Counter[str]:
        """Count the steps that depend on each undefined step id."""
        defined_ids = {step.id for step in self.steps}
        return Counter(
            step_id
            for step in self.steps
            for step_id in set(step.depends_on) - defined_ids
        )

    def ids_can_collide(self) -> bool:
        """Return whether two tasks could get the same id for some choice of owner ids.

        This requires one step's suffix to end with another's: ``x`` with step ``a_1`` and ``x_a``
        with step ``1`` both give ``x_a_1``. Otherwise an id uniquely determines its owner and step.
        """
        suffixes = {step.suffix for step in self.task_steps}
        return any(
            suffix[start:] in suffixes
            for suffix in suffixes
            for start in range(1, len(suffix))
        )
