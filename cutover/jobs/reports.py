"""Reporting jobs: graph views, the task report and the dashboard tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import create_literal_df
from cutover.functions.joins import union_all
from cutover.jobs import landing
from cutover.jobs.stored_plan import screen_inputs
from cutover.operators import dashboard, lineage, views
from cutover.plans.graph import Graph, build_source_product_graph
from cutover.plans.plan import OWNER_KEY, Plan
from cutover.plans.progress import Progress, flatten_report
from cutover.plans.template import Direction, Template
from cutover.session import run_concurrently
from cutover.sources.xlsx import MAX_CELL_LENGTH
from cutover.storage.exports import write_graph, write_graphs_by_root
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize
from cutover.storage.workbook_export import write_workbooks

WORKBOOKS_DIR = "task_workbooks"
# An id plus its separator takes at least two characters, which bounds the number of ids per cell.
MAX_IDS_PER_CELL = MAX_CELL_LENGTH // 2 + 1


def run_reports(
    progress: Progress, output: Output, inspect_product: str | None
) -> DataFrame:
    """Write five graph views, the task report and the dashboard tables from one plan.

    ``product_status_view`` shows the upstream dependencies of ``inspect_product``. Returns the
    row counts of each written output.
    """
    names = create_literal_df(
        output.spark, [(inspect_product,)], root="string"
    ).dropna()

    def write_outputs() -> DataFrame:
        match_roots = partial(_match_roots, progress.plan, names, output)
        return _write_reports(
            *run_concurrently(output.spark, progress.materialized, match_roots), output
        )

    return output.after_checks(partial(screen_inputs, progress, output), write_outputs)


def write_dashboard(tasks: DataFrame, output: Output) -> DataFrame:
    """Write one table per chart type and return their union."""
    return union_all(output.write_all(**dashboard.build_chart_tables(tasks)))


def write_lineage_views(
    progress: Progress, names: DataFrame, direction: Direction, output: Output
) -> Graph:
    """Write a lineage view for each requested ``root`` name and quarantine unmatched names."""
    roots = _match_roots(progress.plan, names, output)
    return write_graphs_by_root(
        output, views.build_lineage_view(progress, roots, direction)
    )


def write_source_view(progress: Progress, source: str, output: Output) -> Graph:
    """Write ``source_status_view``, the downstream lineage of one source."""
    source_df = create_literal_df(output.spark, [(source,)], root="string")
    return write_lineage_views(
        progress, source_df, Direction.DOWNSTREAM, output / "source_status_view"
    )


def write_report_workbooks(report: DataFrame, output: Output) -> int:
    """Write the task report as workbooks, with tasks grouped by owner."""
    return write_workbooks(
        output, WORKBOOKS_DIR, flatten_report(report), [*OWNER_KEY, "id_task"]
    )


def run_workbook_report(
    catalog_files: DataFrame,
    status_files: DataFrame,
    template: Template,
    output: Output,
) -> DataFrame:
    """Ingest catalogue and status workbooks, then write the task report as a table and workbooks."""
    catalog, updates = run_concurrently(
        output.spark,
        lambda: landing.land_catalog_workbooks(catalog_files, output),
        lambda: landing.land_status_workbooks(status_files, output),
    )
    progress = Progress(Plan(catalog, template), updates)
    screen_inputs(progress, output)
    report = output.write("task_report", progress.report())
    write_report_workbooks(report, output)
    return report


def _write_reports(progress: Progress, roots: DataFrame, output: Output) -> DataFrame:
    plan, spark = progress.plan, output.spark
    parallel_views = {
        "template_view": lambda: views.build_template_view(
            plan.template.to_table(spark)
        ),
        "source_product_view": lambda: views.build_type_view(
            build_source_product_graph(plan)
        ),
        "product_status_view": lambda: views.build_lineage_view(
            progress, roots, Direction.UPSTREAM
        ),
    }
    # Written in order: both views share their edges, which are cheaper to read back than recompute.
    sequential_views = {
        "full_status_view": lambda: views.build_full_status_view(progress),
        "full_view": lambda: Graph(
            views.build_full_view(plan).vertices,
            (output / "full_status_view").read("edges"),
        ),
    }
    table_writers = {
        "task_report": lambda name: output.write(name, progress.report()),
        "dashboard_tables": lambda name: write_dashboard(progress.tasks, output / name),
    }

    def write_view(name: str, build: Callable[[], Graph]) -> DataFrame:
        rows = write_graph(output / name, build()).rows()
        return rows.select(F.lit(name).alias("output_name"), "kind")

    def write_table(name: str, write: Callable[[str], DataFrame]) -> DataFrame:
        return write(name).select(F.lit(name), F.lit("row"))

    written_dfs = run_concurrently(
        spark,
        lambda: union_all(write_view(*entry) for entry in sequential_views.items()),
        *(partial(write_view, *entry) for entry in parallel_views.items()),
        *(partial(write_table, *entry) for entry in table_writers.items()),
    )
    fields = {"output_name": "string", "kind": "string"}
    names = [*parallel_views, *sequential_views, *table_writers]
    placeholder_rows = create_literal_df(
        spark, [(name, None) for name in names], **fields
    )
    row_kinds = union_all(df.toDF(*fields) for df in (*written_dfs, placeholder_rows))
    row_counts = row_kinds.groupBy("output_name").agg(
        F.count("kind").alias("n_rows"),
        F.count_if(F.col("kind") == "vertex").alias("n_vertices"),
        F.count_if(F.col("kind") == "edge").alias("n_edges"),
    )
    return materialize(row_counts)


def _match_roots(plan: Plan, names: DataFrame, output: Output) -> DataFrame:
    roots = lineage.find_roots(plan, names)
    unmatched = names.select("root").distinct().join(roots, "root", "anti")
    output.quarantine("unmatched_names", unmatched)
    return roots
