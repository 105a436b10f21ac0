"""Queries over draft templates that teams submit as JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.text import join_list_cell
from cutover.functions.workers import repartition_for_parsing
from cutover.jobs import landing
from cutover.jobs.custom_fields import write_custom_fields
from cutover.operators import drafts, views
from cutover.sources.schemas import TEMPLATE_FILES
from cutover.sources.template_files import parse_files, read_template_file
from cutover.storage.exports import write_graph
from cutover.workspace import Workspace


def read_template_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON templates into a single table of steps."""
    data = Workspace(spark, data_dir)
    steps = landing.land_template_files(
        _load_template_files(data), data.output("read_template_files")
    )
    dependency_columns = {
        "depends_on": join_list_cell("depends_on"),
        "n_depends_on": F.size("depends_on"),
    }
    return steps.withColumns(dependency_columns)


def validate_template_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each draft for undefined steps, missing or duplicate ids, and unknown types."""
    return drafts.validate_drafts(_load_drafts(Workspace(spark, data_dir)))


def dangling_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps that depend on a step not defined in the same draft."""
    return drafts.find_dangling_dependencies(_load_drafts(Workspace(spark, data_dir)))


def template_draft_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tasks and dependencies each valid draft would generate for the current catalogue."""
    data = Workspace(spark, data_dir)
    return drafts.compute_draft_sizes(_load_drafts(data), data.bare_plan)


def template_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependency cycles in the drafts, which would deadlock their tasks."""
    return drafts.find_draft_cycles(_load_drafts(Workspace(spark, data_dir)))


def template_step_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft's steps by topological level, with transitively redundant dependencies."""
    return drafts.compute_draft_step_order(_load_drafts(Workspace(spark, data_dir)))


def template_draft_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a graph view of every parseable draft, styled like the active template's view."""
    data = Workspace(spark, data_dir)
    view = views.annotate_steps(
        drafts.build_draft_graphs(_load_drafts(data)), "template_id"
    )
    return write_graph(data.output("template_draft_views"), view).rows("template_id")


def task_custom_fields(
    spark: SparkSession,
    data_dir: str,
    template_id: int | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write each task's custom fields, as defined by a draft or by the JSON file at ``path``."""
    data = Workspace(spark, data_dir)
    files, selected_id = (
        (read_template_file(spark, path), 1)
        if path
        else (_load_template_files(data), template_id)
    )
    return write_custom_fields(
        files, data.catalog, data.output("task_custom_fields"), selected_id
    )


def _load_template_files(data: Workspace) -> DataFrame:
    return repartition_for_parsing(data.table(TEMPLATE_FILES))


def _load_drafts(data: Workspace) -> DataFrame:
    return parse_files(_load_template_files(data))
