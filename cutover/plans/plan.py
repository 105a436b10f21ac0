"""Build a plan by applying a task template to a catalogue.

Every source and every product is an *owner* and gets one task per template step of its
type. A dependency between two steps of the same type applies within each owner; one between a
source step and a product step applies across every *link* from a source to a product.

Building a plan shuffles only owners and links. Tasks and dependencies have several times as
many rows, and are derived from those two by narrow transformations that produce no duplicates.
"""

import re
from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.errors import InputError
from cutover.functions.constants import explode_lookup, look_up
from cutover.functions.joins import broadcast_if_small, splittable_join, union_all
from cutover.plans import catalog as catalogs
from cutover.plans.template import Direction, Step, Template
from cutover.sources.schemas import CATALOG
from cutover.storage.scratch import materialize
from cutover.vocabulary import OWNER_TYPES, PRODUCT, SOURCE

OWNER_KEY = ("type_task", "worked_on")
TASK_ID_COLUMNS = ("id_task", *OWNER_KEY, "step")

# Either ``Template.within_owner`` or ``Template.across_links``.
_Adjacent = Callable[[Step, Direction], list[Step]]


def task_id(owner: Column | str, step: Column | str) -> Column:
    """Build the task id for an owner and a step."""
    return F.concat(owner, F.lit("_"), step)


def generate_tasks(template: Template, owners: DataFrame) -> DataFrame:
    """Explode owners to one row per step of their type, adding ``step``, ``description``, ``id_task``."""
    steps = {
        owner_type: [
            (step.id, step.description) for step in template.steps_of(owner_type)
        ]
        for owner_type in OWNER_TYPES
    }
    tasks = explode_lookup(
        owners, F.col("type_task"), steps, step="string", description="string"
    )
    return tasks.withColumn("id_task", task_id("worked_on", "step"))


def generate_dependencies(
    template: Template, owners: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the ``(prerequisite, id_task)`` pairs within the given owners and across the given links."""

    def build_edges(
        df: DataFrame, get_adjacent: _Adjacent, upstream_owner_col: str
    ) -> DataFrame:
        steps = {
            owner_type: [
                (prerequisite.id, step.id)
                for step in template.steps_of(owner_type)
                for prerequisite in get_adjacent(step, Direction.UPSTREAM)
            ]
            for owner_type in OWNER_TYPES
        }
        return explode_lookup(
            df, F.col("type_task"), steps, earlier="string", step="string"
        ).select(
            task_id(upstream_owner_col, "earlier").alias("prerequisite"),
            task_id("worked_on", "step").alias("id_task"),
        )

    same_owner = build_edges(owners, template.within_owner, "worked_on")
    return same_owner.union(
        build_edges(to_bidirectional_links(links), template.across_links, "neighbour")
    )


def to_bidirectional_links(links: DataFrame) -> DataFrame:
    """Return each link in both directions, as an owner and its ``neighbour``, keeping extra columns."""
    extra_cols = [
        column for column in links.columns if column not in ("source", "id_product")
    ]
    from_sources = links.select(F.lit(SOURCE), "source", "id_product", *extra_cols)
    from_products = links.select(F.lit(PRODUCT), "id_product", "source", *extra_cols)
    return from_sources.union(from_products).toDF(*OWNER_KEY, "neighbour", *extra_cols)


def require_distinct_ids(template: Template, tasks: DataFrame) -> None:
    """Raise on duplicate task ids. Most templates rule out collisions, so no scan is needed."""
    if template.ids_can_collide():
        duplicate = tasks.groupBy("id_task").count().filter(F.col("count") > 1).first()
        if duplicate is not None:
            raise InputError(
                f"different tasks would get the same id {duplicate.id_task!r}"
            )


class Plan:
    """The tasks and dependencies generated from a template and a catalogue.

    All DataFrames are lazy, so a query computes only the columns it uses. Queries that read them
    repeatedly should use the ``materialized`` plan. Without a template, a plan has only owners
    and links.
    """

    def __init__(self, catalog: DataFrame, template: Template | None = None):
        self.spark = catalog.sparkSession
        self.catalog = CATALOG.conform(catalog)
        self.template = template or Template([])

    def with_stored_links(self) -> "Plan":
        """Return a copy of this plan with its links materialized."""
        plan = Plan(self.catalog, self.template)
        plan.links = materialize(self.links)
        return plan

    @cached_property
    def materialized(self) -> "Plan":
        """A copy of this plan with its links and owners materialized."""
        plan = self.with_stored_links()
        plan.owners = materialize(plan.owners)
        plan.materialized = plan
        return plan

    def with_parts(self, owners: DataFrame, links: DataFrame) -> "Plan":
        """Return a plan restricted to the given precomputed owners and links."""
        subplan = Plan(self.catalog, self.template)
        subplan.owners, subplan.links, subplan.materialized = owners, links, subplan
        return subplan

    def with_template(self, template: Template) -> "Plan":
        """Return a plan for another template that shares this plan's materialized owners and links."""
        base_plan = self.materialized
        return Plan(self.catalog, template).with_parts(
            base_plan.owners, base_plan.links
        )

    @cached_property
    def links(self) -> DataFrame:
        """The distinct ``(source, id_product)`` pairs."""
        return catalogs.links(self.catalog)

    @cached_property
    def neighbours(self) -> DataFrame:
        """One row per owner and linked ``neighbour``, which is always of the other owner type."""
        return to_bidirectional_links(self.links)

    @cached_property
    def owners(self) -> DataFrame:
        """One row per source and product, with ``n_links`` and the product's name and status."""

        def count_links(key_col: str) -> DataFrame:
            return self.links.groupBy(F.col(key_col).alias("worked_on")).count()

        products = catalogs.deduplicate_products(self.catalog).withColumnRenamed(
            "id_product", "worked_on"
        )
        owners_by_type = {
            PRODUCT: products.join(count_links("id_product"), "worked_on", "left"),
            SOURCE: count_links("source"),
        }
        return union_all(
            df.withColumn("type_task", F.lit(owner_type))
            for owner_type, df in owners_by_type.items()
        ).select(
            *OWNER_KEY,
            "name_product",
            "status_product",
            F.zeroifnull("count").alias("n_links"),
        )

    def owners_of_type(self, owner_type: str) -> DataFrame:
        """Filter ``owners`` to either sources or products."""
        return self.owners.filter(F.col("type_task") == owner_type)

    @cached_property
    def teams(self) -> DataFrame:
        """The ``scrum_team`` of each product, by owner key. Sources have no team."""
        return catalogs.get_product_labels(self.catalog, "scrum_team").select(
            F.lit(PRODUCT).alias("type_task"),
            F.col("id_product").alias("worked_on"),
            "scrum_team",
        )

    @cached_property
    def tasks(self) -> DataFrame:
        """One row per task; see ``tasks_of``."""
        return self.tasks_of(self.owners)

    def tasks_of(self, owners: DataFrame) -> DataFrame:
        """Return the tasks of ``owners``, with counts of their direct prerequisites and dependents.

        ``related_to`` is the label that charts group by: the product name, or else the owner id.
        """

        def count_adjacent(direction: Direction) -> Column:
            same_owner_steps, linked_steps = self.adjacent_steps(direction)
            return F.size(same_owner_steps) + F.size(linked_steps) * F.col("n_links")

        self.require_distinct_ids()
        use_owner_id = (F.col("type_task") == SOURCE) | (F.col("name_product") == "")
        derived_cols = {
            "related_to": F.when(use_owner_id, F.col("worked_on")).otherwise(
                F.col("name_product")
            ),
            "n_prerequisites": count_adjacent(Direction.UPSTREAM),
            "n_dependents": count_adjacent(Direction.DOWNSTREAM),
        }
        tasks = generate_tasks(self.template, owners).withColumns(derived_cols)
        return tasks.drop("name_product", "status_product")

    def with_custom_fields(self, tasks: DataFrame) -> DataFrame:
        """Add the VARIANT ``custom_fields`` of each row's ``step``, if the template has any."""
        if (fields := self.template.custom_fields) is None:
            return tasks
        return splittable_join(tasks, broadcast_if_small(fields), ["step"], "left")

    def adjacent_steps(self, direction: Direction) -> tuple[Column, Column]:
        """Return two arrays of step ids adjacent to a row's ``step``: within its owner, and across links."""

        def look_up_step_ids(get_adjacent: _Adjacent) -> Column:
            ids_by_step = {
                step.id: [other.id for other in get_adjacent(step, direction)]
                for step in self.template.task_steps
            }
            return look_up(F.col("step"), ids_by_step, "array<string>")

        return look_up_step_ids(self.template.within_owner), look_up_step_ids(
            self.template.across_links
        )

    @cached_property
    def dependencies(self) -> DataFrame:
        """The distinct ``(prerequisite, id_task)`` pairs."""
        return generate_dependencies(self.template, self.owners, self.links)

    def require_distinct_ids(self) -> None:
        """Raise if this plan would generate duplicate task ids."""
        if self.template.ids_can_collide():
            require_distinct_ids(
                self.template, generate_tasks(self.template, self.owners)
            )

    def locate(self, df: DataFrame) -> DataFrame:
        """Resolve each row's ``id_task`` to its owner key and ``step``, or nulls if there is no match.

        When ids cannot collide, the id is parsed without a join, so the resulting owner may not
        exist in the catalogue.
        """
        if self.template.ids_can_collide():
            return splittable_join(
                df, self.tasks.select(*TASK_ID_COLUMNS), ["id_task"], "left"
            )
        step_types = {step.id: step.type_task for step in self.template.task_steps}
        suffix = F.regexp_substr(
            "id_task", F.lit(rf"_(?:{'|'.join(map(re.escape, step_types))})\z")
        )
        owner_cols = {
            "type_task": look_up(F.col("step"), step_types),
            "worked_on": F.left("id_task", F.length("id_task") - F.length("step") - 1),
        }
        # Using a generator stops Spark from re-evaluating the regex in each dependent column and filter.
        step = F.explode(F.array(F.substr(suffix, F.lit(2))))
        return df.withColumn("step", step).withColumns(owner_cols)

    def known(self, df: DataFrame) -> DataFrame:
        """Apply ``locate`` and keep only the rows whose ``id_task`` exists in the plan."""
        return splittable_join(self.locate(df), self.owners, OWNER_KEY, "semi")

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``id_task`` is not in the plan. Works even if ids collide."""
        if self.template.ids_can_collide():
            tasks = generate_tasks(self.template, self.owners)
            return splittable_join(df, tasks, ["id_task"], "anti")
        # Use the id as the join key when it matches no step, to avoid skew on a null key.
        resolved = self.locate(df).withColumn(
            "worked_on", F.coalesce("worked_on", "id_task")
        )
        return splittable_join(resolved, self.owners, OWNER_KEY, "anti").select(
            df.columns
        )

    def follow(
        self,
        tasks: DataFrame,
        join_neighbours: Callable[[DataFrame], DataFrame] | None = None,
        links_only: bool = False,
    ) -> DataFrame:
        """Propagate each row to its task's direct dependents, only across links if ``links_only``.

        ``tasks`` must have the owner key and ``step``. In the result, ``TASK_ID_COLUMNS`` identify
        the dependent and all other columns pass through. Only steps with a dependent across links
        are joined, and that join is split to handle skew from widely used sources. Callers with
        an index of the links can pass ``join_neighbours`` to replace that join.
        """
        extra_cols = [
            column for column in tasks.columns if column not in TASK_ID_COLUMNS
        ]

        def explode_next_steps(get_adjacent: _Adjacent) -> DataFrame:
            steps = {
                step.id: [
                    (dst.id, dst.type_task)
                    for dst in get_adjacent(step, Direction.DOWNSTREAM)
                ]
                for step in self.template.task_steps
            }
            return explode_lookup(
                tasks, F.col("step"), steps, next_step="string", next_type="string"
            )

        def select_dependents(df: DataFrame, owner: str) -> DataFrame:
            return df.select(
                task_id(owner, "next_step").alias("id_task"),
                F.col("next_type").alias("type_task"),
                F.col(owner).alias("worked_on"),
                F.col("next_step").alias("step"),
                *extra_cols,
            )

        join_neighbours = join_neighbours or partial(
            splittable_join, self.neighbours, on=OWNER_KEY
        )
        linked = select_dependents(
            join_neighbours(explode_next_steps(self.template.across_links)), "neighbour"
        )
        if links_only:
            return linked
        return select_dependents(
            explode_next_steps(self.template.within_owner), "worked_on"
        ).union(linked)

    def dependencies_among(self, tasks: DataFrame) -> DataFrame:
        """Return the dependencies with both endpoints in ``tasks``.

        ``TASK_ID_COLUMNS`` identify the dependent; all other columns describe the ``prerequisite``.
        """
        edges = self.follow(tasks.withColumn("prerequisite", F.col("id_task")))
        return splittable_join(edges, tasks.select("id_task"), ["id_task"], "semi")
