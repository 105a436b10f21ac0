"""Graphs annotated with display attributes for rendering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import look_up
from cutover.operators import lineage
from cutover.plans import graph as graphs
from cutover.plans.graph import VERTEX_KEY, Graph
from cutover.plans.plan import Plan
from cutover.plans.progress import Progress
from cutover.plans.template import Direction
from cutover.storage.scratch import materialize
from cutover.vocabulary import COMMITTED, DONE, PRODUCT, READY, SOURCE, TASK

# Vertex styles. Tasks are colored by owner type or by status.
SHAPES = {SOURCE: "database", TASK: "square", PRODUCT: "hexagon"}
TEMPLATE_SHAPE = "box"
OWNER_COLORS = {SOURCE: "#fbed8f", PRODUCT: "#8962ad"}
STATUS_COLORS = {DONE: "limegreen", COMMITTED: "royalblue", READY: "violet"}
OTHER_STATUS_COLOR = "darkgrey"

# Tooltip per vertex type: a format string followed by its argument columns.
TITLES = {
    SOURCE: ("System: %s", "name"),
    PRODUCT: ("ID: %s\nName: %s\nStatus: %s", "name", "name_product", "status_product"),
    TASK: ("ID: %s\nDescription: %s\nType: %s", "name", "description", "type_task"),
}
STATUS_TITLE = ("%s\nStatus: %s", "title", "status")
NULL_TEXT = "None"

_DISPLAY_COLUMNS = (*VERTEX_KEY, "title", "shape", "color", "shadow")


def vertex_title() -> Column:
    """Return the tooltip expression for a vertex of any type."""
    titles = [
        F.when(F.col("type") == vertex_type, _format_text(*spec))
        for vertex_type, spec in TITLES.items()
    ]
    return F.coalesce(*titles)


def annotate_by_type(vertices: DataFrame) -> DataFrame:
    """Add the ``title``, ``shape``, ``color`` and ``shadow`` columns."""
    return vertices.withColumns(
        {
            "title": vertex_title(),
            "shape": look_up(F.col("type"), SHAPES),
            "color": look_up(F.coalesce("type_task", "type"), OWNER_COLORS),
            "shadow": F.lit(True),
        }
    )


def annotate_by_status(vertices: DataFrame) -> DataFrame:
    """Apply ``annotate_by_type``, then show each task's status in its color and tooltip."""
    is_task = F.col("type") == TASK
    status_color = F.coalesce(
        look_up(F.col("status"), STATUS_COLORS), F.lit(OTHER_STATUS_COLOR)
    )
    return annotate_by_type(vertices).withColumns(
        {
            "title": F.when(is_task, _format_text(*STATUS_TITLE)).otherwise(
                F.col("title")
            ),
            "color": F.when(is_task, status_color).otherwise(F.col("color")),
        }
    )


def annotate_steps(step_graph: Graph, *leading_columns: str) -> Graph:
    """Style template steps as boxes labeled with their description."""
    null_product_columns = dict.fromkeys(
        ("name_product", "status_product"), F.lit(None).cast("string")
    )
    vertices = annotate_by_type(
        step_graph.vertices.withColumns(null_product_columns)
    ).withColumns({"shape": F.lit(TEMPLATE_SHAPE), "label": F.col("description")})
    return Graph(
        vertices.select(*leading_columns, *_DISPLAY_COLUMNS, "label"), step_graph.edges
    )


def build_template_view(steps: DataFrame) -> Graph:
    """Build a view of the steps in a template table."""
    return annotate_steps(graphs.build_template_graph(steps))


def build_type_view(graph: Graph) -> Graph:
    """Build a view of any subgraph of a plan, colored by type."""
    return Graph(
        annotate_by_type(graph.vertices).select(*_DISPLAY_COLUMNS), graph.edges
    )


def build_full_view(plan: Plan) -> Graph:
    """Build a view of all sources, tasks and products, without statuses."""
    return build_type_view(graphs.full_graph(plan))


def build_full_status_view(progress: Progress) -> Graph:
    """Like ``build_full_view``, but colored by status, with ready tasks marked."""
    return _build_status_view(
        graphs.build_progress_graph(progress, mark_ready=True).without_links()
    )


def build_lineage_view(
    progress: Progress, roots: DataFrame, direction: Direction
) -> Graph:
    """Build the upstream or downstream lineage view of each root from ``lineage.find_roots``.

    Only reported statuses are shown: the subgraph may omit some of a task's
    prerequisites, so a reader could not tell why the task is ready.
    """
    reachable = lineage.find_reachable_vertices(
        progress.plan, roots, direction, with_owner=True
    )
    reachable = materialize(reachable.drop("hops"))
    graph = graphs.build_progress_graph(progress.among(reachable)).without_links()
    members = reachable.select("root", *VERTEX_KEY)
    return _build_status_view(
        lineage.build_subgraphs(graph, members, direction), "root"
    )


def _build_status_view(graph: Graph, *leading_columns: str) -> Graph:
    vertices = annotate_by_status(graph.vertices).select(
        *leading_columns, *_DISPLAY_COLUMNS, "status"
    )
    return Graph(vertices, graph.edges)


def _format_text(text_format: str, *columns: str) -> Column:
    """Format string columns like ``format_string``, without reparsing the format for each row."""
    prefix, *suffixes = text_format.split("%s")
    parts = [F.lit(prefix)]
    for column, suffix in zip(columns, suffixes, strict=True):
        parts += [F.coalesce(column, F.lit(NULL_TEXT)), F.lit(suffix)]
    return F.concat(*parts)
