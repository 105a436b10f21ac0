"""Maintenance queries that apply incremental updates to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.constants import create_literal_df
from cutover.functions.dates import SPRINT_DAYS, days, moment
from cutover.functions.joins import splittable_join
from cutover.functions.workers import repartition_for_parsing
from cutover.jobs import adoption, stored_plan
from cutover.jobs.custom_fields import select_draft
from cutover.jobs.repairs import repair_inputs
from cutover.jobs.stored_catalog import StoredCatalog
from cutover.jobs.stored_statuses import StoredReport, StoredStatuses
from cutover.operators.catalog_changes import KEPT, compute_change_impact
from cutover.plans.graph import EDGE_KEY, build_plan_graph
from cutover.plans.plan import OWNER_KEY, Plan
from cutover.plans.updates import get_last_reported_at
from cutover.sources.schemas import TEMPLATE_FILES
from cutover.storage.exports import read_graph, write_graph
from cutover.workspace import Workspace


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the register export into the stored catalogue and return each product's outcome."""
    data = Workspace(spark, data_dir)
    stored_catalog = StoredCatalog(data.output("catalog_upsert"))
    stored_catalog.initialize(data.catalog)
    outcomes = stored_catalog.merge(data.register, "register")
    joined_df = splittable_join(
        stored_catalog.table.read(), outcomes, ["id_product"], "left"
    )
    return joined_df.fillna({"outcome": KEPT})


def catalog_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the register export would affect the tasks, without applying it."""
    data = Workspace(spark, data_dir)
    return compute_change_impact(data.progress, data.register)


def extend_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the register export to the stored plan and return all edges, flagging the new ones."""
    data = Workspace(spark, data_dir)
    output = data.output("extend_plan")
    write_graph(output, build_plan_graph(data.plan, custom_fields=True))
    added_graph = stored_plan.extend_plan(Plan(data.register, data.template), output)
    new_edges = added_graph.edges.withColumn("is_new", F.lit(True))
    return (
        read_graph(output)
        .edges.join(new_edges, list(EDGE_KEY), "left")
        .fillna({"is_new": False})
    )


def adopt_template(
    spark: SparkSession, data_dir: str, template_id: int | None = None
) -> DataFrame:
    """Apply a draft template to the stored plan and report the added, removed and retained tasks."""
    data = Workspace(spark, data_dir)
    output = data.output("adopt_template")
    draft = select_draft(
        repartition_for_parsing(data.table(TEMPLATE_FILES)),
        template_id,
        like=data.template,
    )
    Plan(data.catalog, draft.template).require_distinct_ids()
    loaded = stored_plan.load_plan_if_changed(data.plan, data.updates, output)
    if draft.template_id is None:
        return create_literal_df(spark, [], **adoption.OUTCOME_COLUMNS)
    return adoption.adopt_template(draft, data.updates, output, loaded)


def repair_plan_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inputs with spellings and typos corrected; return each status before and after."""
    data = Workspace(spark, data_dir)
    return repair_inputs(data.progress, data.output("repair_plan_inputs"))


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the status files into the stored task table in two batches, earlier files first."""
    data = Workspace(spark, data_dir)
    stored_statuses = StoredStatuses(data.plan, data.output("status_upsert"))
    stored_statuses.initialize()
    batch_seq = F.col("batch_seq")
    min_seq, max_seq = (
        seq or 0 for seq in data.updates.agg(F.min(batch_seq), F.max(batch_seq)).first()
    )
    is_early = batch_seq <= (min_seq + max_seq) // 2
    stored_statuses.merge(data.updates.filter(is_early), "earlier-files")
    stored_statuses.merge(data.updates.filter(~is_early), "later-files")
    return stored_statuses.read()


def refresh_task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the last sprint's updates to the stored report and return the tasks that changed."""
    data = Workspace(spark, data_dir)
    cutoff = moment(get_last_reported_at(data.updates)) - days(SPRINT_DAYS)
    is_recent = (F.col("reported_at") > cutoff).eqNullSafe(True)
    stored_report = StoredReport(data.plan, data.output("refresh_task_report"))
    if stored_report.table.exists():
        # Rows of any date may have arrived since the last run; re-merging processed rows is a no-op.
        return stored_report.merge(data.updates, "last-sprint")
    stored_report.initialize(data.updates.filter(~is_recent))
    return stored_report.merge(data.updates.filter(is_recent), "last-sprint")


def revise_task_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the register export into the stored report, rewriting only the affected tasks."""
    data = Workspace(spark, data_dir)
    stored_report = StoredReport(data.plan, data.output("revise_task_report"))
    stored_report.initialize()
    stored_report.apply(data.updates, "log")
    stored_report.merge_catalog(data.register, "register")
    count_columns = ("n_prerequisites", "n_done_prerequisites")
    return stored_report.read().select(
        "id_task", *OWNER_KEY, "related_to", "status", *count_columns
    )
