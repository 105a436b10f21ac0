"""Upsert a new delivery of catalogue rows and compute its impact on the catalogue and the plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import splittable_join, union_all
from cutover.plans import catalog as catalogs
from cutover.plans.plan import OWNER_KEY, Plan, generate_dependencies
from cutover.plans.progress import Progress
from cutover.sources.schemas import CATALOG

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"


def upsert_catalog(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert ``delivery`` into the catalogue, replacing all rows of each delivered product."""
    retained_rows = splittable_join(
        stored, _distinct_product_ids(delivery), ["id_product"], "anti"
    )
    return catalogs.rows_with_id(union_all([retained_rows, delivery]))


def classify_delivered_products(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Classify each delivered product as inserted, updated or unchanged."""
    delivered = catalogs.rows_with_id(delivery)
    existing = splittable_join(
        stored, _distinct_product_ids(delivered), ["id_product"], "semi"
    )
    tagged_dfs = [
        existing.withColumn("stored", F.lit(True)),
        delivered.withColumn("stored", F.lit(False)),
    ]
    outcome = (
        F.when(~F.bool_or("in_stored"), INSERTED)
        .when(F.bool_and(F.col("in_stored") & ~F.col("only_stored")), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        union_all(tagged_dfs)
        .groupBy(*CATALOG.columns)
        .agg(
            F.bool_or("stored").alias("in_stored"),
            F.bool_and("stored").alias("only_stored"),
        )
        .groupBy("id_product")
        .agg(outcome.alias("outcome"))
    )


def compute_change_impact(old: Progress, delivery: DataFrame) -> DataFrame:
    """Return tasks that ``delivery`` would add, remove, rename, or give new prerequisites or status."""
    new_plan = Plan(upsert_catalog(old.plan.catalog, delivery), old.plan.template)
    new = Progress(new_plan, old.updates, old.reported)

    def select_prefixed(progress: Progress, prefix: str) -> DataFrame:
        tasks = progress.tasks.select("id_task", "status", "related_to")
        return tasks.toDF("id_task", f"{prefix}_status", f"{prefix}_name")

    old_status = F.col("old_status")
    new_status = F.col("new_status")
    outcome = (
        F.when(old_status.isNull(), "added")
        .when(new_status.isNull(), "removed")
        .otherwise("changed")
    )
    is_renamed = (outcome == "changed") & ~F.col("old_name").eqNullSafe(
        F.col("new_name")
    )
    return (
        select_prefixed(old, "old")
        .join(select_prefixed(new, "new"), "id_task", "full")
        .join(_rewiring(old.plan, new.plan), "id_task", "left")
        .filter(
            is_renamed
            | ~old_status.eqNullSafe(new_status)
            | F.col("n_gained").isNotNull()
        )
        .select(
            "id_task",
            outcome.alias("outcome"),
            "old_status",
            "new_status",
            F.zeroifnull("n_gained").alias("n_gained"),
            F.zeroifnull("n_lost").alias("n_lost"),
            is_renamed.alias("renamed"),
        )
    )


def _distinct_product_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select("id_product").distinct()


def _rewiring(old: Plan, new: Plan) -> DataFrame:
    """Count prerequisites added and removed per task, using the owners and links that differ."""

    def diff_dependencies(plan: Plan, other: Plan, sign: int) -> DataFrame:
        owners = plan.owners.join(other.owners, list(OWNER_KEY), "anti")
        links = plan.links.join(other.links, plan.links.columns, "anti")
        return generate_dependencies(plan.template, owners, links).withColumn(
            "sign", F.lit(sign)
        )

    sign = F.col("sign")
    return (
        diff_dependencies(new, old, 1)
        .union(diff_dependencies(old, new, -1))
        .groupBy("id_task", "prerequisite")
        .agg(F.sum(sign).alias("sign"))
        .filter(sign != 0)
        .groupBy("id_task")
        .agg(
            F.count_if(sign > 0).alias("n_gained"), F.count_if(sign < 0).alias("n_lost")
        )
    )
