"""Data quality checks for the catalogue, the template and the status log.

Each finding is a row ``(problem, subject, n)``: the issue type, the affected item and the
number of occurrences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import create_literal_df
from cutover.functions.joins import union_all
from cutover.plans import catalog as catalogs
from cutover.plans import updates as log
from cutover.plans.plan import Plan, generate_tasks
from cutover.sources.schemas import UPDATES
from cutover.vocabulary import OWNER_TYPES, PRODUCT

# Warnings only: these are reported but do not fail a strict run.
HARMLESS_PROBLEMS = ("no_sources", "empty_source")


def all_findings(plan: Plan, updates: DataFrame) -> DataFrame:
    """Run all checks on the three inputs. Id collisions are reported rather than raised."""
    return union_all(
        [
            validate_catalog(plan),
            validate_structure(plan),
            validate_updates(plan, updates),
        ]
    )


def validate_catalog(plan: Plan) -> DataFrame:
    """Rows without an id, products without sources, and lists with an empty entry."""
    unlinked_products = plan.owners_of_type(PRODUCT).filter(F.col("n_links") == 0)
    return _count_findings(
        _select_findings(
            catalogs.rows_without_id(plan.catalog), F.lit("null_product_id"), F.lit("")
        ),
        _select_findings(unlinked_products, F.lit("no_sources"), F.col("worked_on")),
        _select_findings(
            plan.links.filter(F.col("source") == ""),
            F.lit("empty_source"),
            F.col("id_product"),
        ),
    )


def validate_structure(plan: Plan) -> DataFrame:
    """Find undefined steps, steps of unknown type, and name collisions between vertices."""
    template = plan.template
    step_findings = [
        ("undefined_step", name, n) for name, n in template.undefined_steps().items()
    ]
    step_findings += [
        ("unknown_type", step.id, 1)
        for step in template.steps
        if step.type_task not in OWNER_TYPES
    ]
    if template.ids_can_collide():
        tasks = generate_tasks(template, plan.owners)
    else:
        # Task ids are unique, so a task can only collide with an owner id.
        tasks = plan.known(
            plan.owners.select(F.col("worked_on").alias("id_task"))
        ).distinct()
    name_counts = _count_findings(
        _select_findings(plan.owners, F.lit("name_clash"), F.col("worked_on")),
        _select_findings(tasks, F.lit("name_clash"), F.col("id_task")),
    )
    return name_counts.filter(F.col("n") > 1).union(
        create_literal_df(
            plan.spark, step_findings, problem="string", subject="string", n="bigint"
        )
    )


def validate_updates(plan: Plan, updates: DataFrame) -> DataFrame:
    """Find updates with a null or unknown task. Duplicate updates are counted once."""
    updates = UPDATES.conform(updates).select("task", *log.POSITION_COLUMNS)
    unmatched = log.filter_unknown_tasks(updates, plan)
    problem = F.when(F.col("task").isNull(), "null_task").otherwise("unknown_task")
    return _count_findings(
        _select_findings(unmatched.distinct(), problem, F.coalesce("task", F.lit("")))
    )


def _select_findings(df: DataFrame, problem: Column, subject: Column) -> DataFrame:
    return df.select(problem.alias("problem"), subject.alias("subject"))


def _count_findings(*occurrences: DataFrame) -> DataFrame:
    return (
        union_all(occurrences)
        .groupBy("problem", "subject")
        .agg(F.count("*").alias("n"))
    )
