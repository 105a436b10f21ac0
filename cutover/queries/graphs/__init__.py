"""Plan graph queries: storage, annotated views for visualisation, and lineage from any vertex."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.jobs import stored_plan
from cutover.jobs.reports import write_lineage_views
from cutover.operators import impact, lineage, views
from cutover.plans import graph
from cutover.plans.template import Direction
from cutover.sources.schemas import REQUESTS, TEMPLATE
from cutover.sources.step_fields import CUSTOM_FIELDS
from cutover.storage.exports import write_graph
from cutover.vocabulary import PRODUCT, SOURCE
from cutover.workspace import Workspace


def load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inputs, store the graph with its statuses, and return the stored vertices."""
    data = Workspace(spark, data_dir)
    stored_graph = stored_plan.load_plan(data.progress, data.output("load_plan"))
    return stored_graph.vertices.drop(CUSTOM_FIELDS)


def export_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the complete graph for graph viewers and return the edges of all four types."""
    data = Workspace(spark, data_dir)
    plan_graph = graph.build_plan_graph(data.plan, custom_fields=True)
    return write_graph(data.output("export_graph"), plan_graph).edges


def full_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vertices with their basic attributes, and the workflow edges between them."""
    return graph.full_graph(Workspace(spark, data_dir).plan).rows().drop("status")


def task_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the tasks, with reported statuses and dependencies, for scheduling tools."""
    tasks = graph.build_task_graph(Workspace(spark, data_dir).progress)
    return tasks.rows().drop("type", "name_product", "status_product")


def open_work_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph that still has open work."""
    subgraph = graph.build_open_work_graph(Workspace(spark, data_dir).progress)
    return subgraph.rows().select("kind", "type", "name", "target")


def template_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a graph view of the active template's steps."""
    data = Workspace(spark, data_dir)
    view = views.build_template_view(data.table(TEMPLATE))
    return write_graph(data.output("template_view"), view).rows()


def source_product_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a graph view of which sources feed which products."""
    data = Workspace(spark, data_dir)
    view = views.build_type_view(graph.build_source_product_graph(data.bare_plan))
    return write_graph(data.output("source_product_view"), view).rows()


def full_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a graph view of all sources, tasks and products."""
    data = Workspace(spark, data_dir)
    return write_graph(
        data.output("full_view"), views.build_full_view(data.plan)
    ).rows()


def full_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full graph view, with tasks coloured by status and readiness."""
    data = Workspace(spark, data_dir)
    view = views.build_full_status_view(data.progress)
    return write_graph(data.output("full_status_view"), view).rows()


def product_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an upstream lineage view for each requested product."""
    data = Workspace(spark, data_dir)
    return _write_requested_views(
        data, PRODUCT, Direction.UPSTREAM, "product_status_view"
    )


def source_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a downstream lineage view for each requested source."""
    data = Workspace(spark, data_dir)
    return _write_requested_views(
        data, SOURCE, Direction.DOWNSTREAM, "source_status_view"
    )


def product_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sources and tasks that each product depends on, directly or transitively."""
    return lineage.find_product_upstream(Workspace(spark, data_dir).plan)


def source_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tasks and products that depend on each source, directly or transitively."""
    return lineage.source_downstream(Workspace(spark, data_dir).plan)


def task_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks, products and sources that each task would block if it were delayed."""
    return impact.task_impact(Workspace(spark, data_dir).plan)


def _write_requested_views(
    data: Workspace, view_kind: str, direction: Direction, job_name: str
) -> DataFrame:
    requests = data.table(REQUESTS).filter(F.col("view_kind") == view_kind)
    roots = requests.select(F.col("vertex_name").alias("root"))
    return write_lineage_views(
        data.progress, roots, direction, data.output(job_name)
    ).rows("root")
