"""Progress rolled up by step, source, team and consumer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import create_literal_df
from cutover.functions.joins import splittable_join
from cutover.functions.sets import LARGE_SET_THRESHOLD, count_union_members
from cutover.functions.statuses import COUNT_COLUMNS, percentage, status_counts
from cutover.operators.dashboard import TOTAL_LABEL
from cutover.plans import catalog as catalogs
from cutover.plans.plan import OWNER_KEY
from cutover.plans.progress import Progress
from cutover.storage.scratch import materialize
from cutover.vocabulary import PRODUCT, SOURCE

PORTFOLIO_DIMENSIONS = ("scrum_team", "po", "location", "in_external_delivery")


def compute_step_funnel(progress: Progress) -> DataFrame:
    """Return status counts for every template step, including steps with no tasks."""
    plan = progress.plan
    steps = create_literal_df(
        plan.spark,
        [(step.id, step.description, step.type_task) for step in plan.template.steps],
        step="string",
        description="string",
        type_task="string",
    )
    return (
        steps.join(progress.tasks.groupBy("step").agg(*status_counts()), "step", "left")
        .fillna(0, list(COUNT_COLUMNS))
        .withColumn("pct_done", percentage("n_done", "n_tasks"))
    )


def check_source_release(progress: Progress) -> DataFrame:
    """Check, for each source, whether all the products it feeds have finished their own tasks."""
    open_counts = materialize(progress.open_tasks.groupBy(*OWNER_KEY).count())

    def get_open_counts(owner_type: str, *columns: str) -> DataFrame:
        return (
            open_counts.filter(F.col("type_task") == owner_type)
            .drop("type_task")
            .toDF(*columns)
        )

    products = get_open_counts(PRODUCT, "id_product", "n_open")
    release_status = (
        splittable_join(progress.plan.links, products, ["id_product"], "left")
        .groupBy("source")
        .agg(
            F.count("*").alias("n_products"),
            F.count("n_open").alias("n_unfinished"),
            F.min(F.when(F.col("n_open") > 0, F.col("id_product"))).alias(
                "first_unfinished"
            ),
        )
        .withColumn("releasable", F.col("n_unfinished") == 0)
    )
    sources = get_open_counts(SOURCE, "source", "n_open_tasks")
    return release_status.join(sources, "source", "left").fillna({"n_open_tasks": 0})


def compute_portfolio_progress(progress: Progress) -> DataFrame:
    """Aggregate the products' own tasks by each of ``PORTFOLIO_DIMENSIONS``, plus a grand total."""
    sum_columns = ["n_tasks", "n_done", "n_committed", "n_ready"]
    counts = (
        progress.tasks.filter(F.col("type_task") == PRODUCT)
        .groupBy(F.col("worked_on").alias("id_product"))
        .agg(*status_counts())
    )
    labels = {
        **{name: F.col(name) for name in PORTFOLIO_DIMENSIONS},
        "all": F.lit(TOTAL_LABEL),
    }
    group_keys = [
        F.struct(F.lit(name).alias("dimension"), label.alias("label"))
        for name, label in labels.items()
    ]
    return (
        catalogs.get_product_labels(progress.plan.catalog, *PORTFOLIO_DIMENSIONS)
        .join(counts, "id_product", "left")
        .fillna(0, sum_columns)
        .select(F.inline(F.array(*group_keys)), *sum_columns)
        .groupBy("dimension", "label")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(F.col("n_done") == F.col("n_tasks")).alias("n_finished"),
            *(F.sum(column).alias(column) for column in sum_columns),
        )
        .withColumn("pct_done", percentage("n_done", "n_tasks"))
    )


def consumer_impact(
    progress: Progress, large_set: int = LARGE_SET_THRESHOLD
) -> DataFrame:
    """Count each consumer's products and their sources, in total and for unfinished products."""
    plan = progress.plan
    unfinished = (
        progress.open_tasks.filter(F.col("type_task") == PRODUCT)
        .select(F.col("worked_on").alias("id_product"), F.lit(True).alias("unfinished"))
        .distinct()
    )
    consumers = catalogs.get_product_consumers(plan.catalog)
    consumer_products = materialize(
        splittable_join(consumers, unfinished, ["id_product"], "left")
    )
    product_counts = consumer_products.groupBy("consumer").agg(
        F.count("*").alias("n_products"), F.count("unfinished").alias("n_unfinished")
    )
    # Count each consumer's sources in two scopes: all products, and unfinished products only.
    scoped_products = consumer_products.withColumn("unfinished", F.lit(False)).union(
        consumer_products.filter("unfinished")
    )
    union_sizes = count_union_members(
        scoped_products.select(F.struct("consumer", "unfinished"), "id_product"),
        plan.links.select("id_product", "source"),
        large_set,
    )
    source_counts = union_sizes.groupBy("holder.consumer").agg(
        F.max("n").alias("n_sources"),
        F.max(F.when(F.col("holder.unfinished"), F.col("n"))).alias(
            "n_sources_unfinished"
        ),
    )
    return product_counts.join(source_counts, "consumer", "left").fillna(0)
