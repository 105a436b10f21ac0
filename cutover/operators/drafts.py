"""Validate and analyse draft templates before one is activated.

Functions take the output of ``template_files.parse_files``: one row per draft, with its ``steps``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.arrays import has_bit, array_indices, let, transitive_closure
from cutover.functions.joins import splittable_join, union_all
from cutover.functions.text import join_list_cell
from cutover.plans.graph import Graph, build_template_graph
from cutover.plans.plan import Plan
from cutover.sources.template_files import steps_of
from cutover.storage.scratch import materialize
from cutover.vocabulary import OWNER_TYPES, SOURCE


def validate_drafts(drafts: DataFrame) -> DataFrame:
    """Return the errors that make a draft unusable; ``step_no`` 0 marks a file-level error."""
    return _collect_findings(materialize(drafts.select("template_id", "steps")))


def find_dangling_dependencies(drafts: DataFrame) -> DataFrame:
    """Return one row per step and distinct ``prerequisite`` that its draft does not define."""
    undefined = F.array_except(F.flatten("steps.depends_on"), "steps.id_task")
    return (
        drafts.withColumn("undefined", undefined)
        .select(
            "template_id", "undefined", F.posexplode("steps").alias("index", "step")
        )
        .select(
            "template_id",
            (F.col("index") + 1).alias("step_no"),
            "step.id_task",
            F.explode(F.array_intersect("step.depends_on", "undefined")).alias(
                "prerequisite"
            ),
        )
    )


def compute_draft_sizes(drafts: DataFrame, plan: Plan) -> DataFrame:
    """Count the tasks and dependencies each valid draft would generate for the plan's catalogue.

    Both are derived from the source, product and link counts, so no draft is actually expanded.
    """
    is_source = F.col("type_task") == SOURCE
    n_sources, n_products, n_links = plan.owners.agg(
        F.count_if(is_source),
        F.count_if(~is_source),
        F.sum(F.when(is_source, F.col("n_links"))),
    ).first()
    drafts = materialize(drafts.select("template_id", "steps"))
    valid_drafts = drafts.join(
        _collect_findings(drafts).select("template_id").distinct(),
        "template_id",
        "anti",
    )
    steps = materialize(steps_of(valid_drafts))
    prerequisites = steps.select(
        "template_id", "id_task", F.col("type_task").alias("earlier_type")
    )
    dependencies = steps.withColumn(
        "id_task", F.explode(F.array_distinct("depends_on"))
    ).join(prerequisites, ["template_id", "id_task"])

    n_owners = F.when(is_source, n_sources).otherwise(n_products).cast("bigint")
    is_same_type = F.col("earlier_type") == F.col("type_task")
    n_edges = F.when(is_same_type, n_owners).otherwise(n_links or 0)
    return (
        steps.select(
            "template_id", n_owners.alias("tasks"), F.lit(0).alias("dependencies")
        )
        .union(dependencies.select("template_id", F.lit(0), n_edges))
        .groupBy("template_id")
        .agg(
            F.sum("tasks").alias("n_tasks"),
            F.sum("dependencies").alias("n_dependencies"),
        )
    )


def find_draft_cycles(drafts: DataFrame) -> DataFrame:
    """Return the steps in dependency cycles, each with its cycle's smallest step id and size."""

    def find_cycles(ids: Column, adjacency: Column, ancestors: Column) -> Column:
        def build_row(step: Column) -> Column:
            def is_mutually_reachable(other: Column) -> Column:
                return has_bit(ancestors[step], other) & has_bit(ancestors[other], step)

            return let(
                F.filter(array_indices(ids), is_mutually_reachable),
                lambda cycle: F.struct(
                    ids[step].alias("id_task"),
                    ids[cycle[0]].alias("cycle_id"),
                    F.size(cycle).alias("n_steps"),
                ),
            )

        return F.transform(_steps_in_cycles(ancestors), build_row)

    return _analyse_each_draft(drafts, find_cycles)


def compute_draft_step_order(drafts: DataFrame) -> DataFrame:
    """Return each step's level and transitively implied dependencies, for acyclic drafts only."""

    def compute_order(ids: Column, adjacency: Column, ancestors: Column) -> Column:
        def sort_key(step: Column) -> Column:
            n_ancestors = F.aggregate(
                ancestors[step], F.lit(0), lambda acc, word: acc + F.bit_count(word)
            )
            return F.struct(n_ancestors, step.alias("step"))

        def assign_level(levels: Column, step: Column) -> Column:
            max_parent_level = F.array_max(
                F.transform(adjacency[step], lambda parent: levels[parent])
            )
            level = F.zeroifnull(max_parent_level) + 1
            return F.transform(
                levels, lambda current, i: F.when(i == step, level).otherwise(current)
            )

        def build_row(level: Column, step: Column) -> Column:
            def is_implied(parent: Column) -> Column:
                return F.exists(
                    adjacency[step], lambda other: has_bit(ancestors[other], parent)
                )

            implied = F.transform(
                F.filter(adjacency[step], is_implied), lambda parent: ids[parent]
            )
            fields = {
                "id_task": ids[step],
                "level_no": level,
                "implied": join_list_cell(implied),
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        # A step has more ancestors than any of its ancestors do, so this is a topological sort.
        topological_order = F.sort_array(F.transform(array_indices(ids), sort_key))[
            "step"
        ]
        levels = F.aggregate(topological_order, array_indices(ids), assign_level)
        return F.when(
            F.size(_steps_in_cycles(ancestors)) == 0, F.transform(levels, build_row)
        )

    return _analyse_each_draft(drafts, compute_order)


def build_draft_graphs(drafts: DataFrame) -> Graph:
    """Build the step graph of every readable draft, showing the first step for a duplicate id."""
    steps = steps_of(drafts).filter(F.col("id_task").isNotNull())
    merged = steps.groupBy("template_id", "id_task").agg(
        F.min_by(F.struct("description", "type_task"), "step_no").alias("first"),
        F.flatten(F.collect_list("depends_on")).alias("depends_on"),
    )
    return build_template_graph(
        materialize(merged.select("*", "first.*")), "template_id"
    )


def _collect_findings(drafts: DataFrame) -> DataFrame:
    def to_findings(df: DataFrame, problem: Column, detail: Column) -> DataFrame:
        finding = {"problem": problem, "detail": detail}
        return df.withColumns(finding).select("template_id", "step_no", *finding)

    steps = steps_of(drafts)
    step_id = F.col("id_task")
    blank = F.lit("")
    empty_drafts = drafts.filter(F.get("steps", 0).isNull()).withColumn(
        "step_no", F.lit(0)
    )
    duplicate_ids = (
        steps.groupBy("template_id", "id_task")
        .agg(F.min("step_no").alias("first_no"), F.count("*").alias("n_uses"))
        .filter(F.col("n_uses") > 1)
    )
    duplicate_steps = splittable_join(steps, duplicate_ids, ["template_id", "id_task"])
    step_type = F.coalesce("type_task", blank)
    return union_all(
        [
            to_findings(
                empty_drafts,
                F.nvl2("steps", F.lit("empty"), F.lit("unreadable")),
                blank,
            ),
            to_findings(steps.filter(step_id.isNull()), F.lit("missing_id"), blank),
            to_findings(
                duplicate_steps.filter("step_no > first_no"),
                F.lit("duplicate_id"),
                step_id,
            ),
            to_findings(
                steps.filter(~step_type.isin(*OWNER_TYPES)),
                F.lit("unknown_type"),
                step_type,
            ),
            to_findings(
                find_dangling_dependencies(drafts),
                F.lit("undefined_step"),
                F.col("prerequisite"),
            ),
        ]
    )


def _analyse_each_draft(
    drafts: DataFrame, analyse: Callable[[Column, Column, Column], Column]
) -> DataFrame:
    """Apply ``analyse`` to each draft's graph. A draft is a single row, so no shuffle is needed.

    ``analyse`` builds the output rows from the sorted step ids, an adjacency list of each step's
    prerequisite indices, and a bitset of each step's ancestors. Steps with the same id are merged;
    null ids and undefined dependencies are ignored.
    """

    def analyse_steps(steps: Column) -> Column:
        def analyse_ids(ids: Column) -> Column:
            def get_prerequisite_indices(step_id: Column) -> Column:
                matching_steps = F.filter(
                    steps, lambda step: step["id_task"] == step_id
                )
                prerequisite_ids = F.array_distinct(
                    F.flatten(matching_steps["depends_on"])
                )
                indices = F.transform(
                    prerequisite_ids, lambda name: F.array_position(ids, name) - 1
                )
                return F.sort_array(F.array_remove(indices.cast("array<int>"), -1))

            def analyse_adjacency(adjacency: Column) -> Column:
                return let(
                    transitive_closure(adjacency),
                    lambda ancestors: analyse(ids, adjacency, ancestors),
                )

            return let(F.transform(ids, get_prerequisite_indices), analyse_adjacency)

        return let(
            F.sort_array(F.array_distinct(F.array_compact(steps["id_task"]))),
            analyse_ids,
        )

    return drafts.select("template_id", F.inline(let(F.col("steps"), analyse_steps)))


def _steps_in_cycles(ancestors: Column) -> Column:
    return F.filter(
        array_indices(ancestors), lambda step: has_bit(ancestors[step], step)
    )
