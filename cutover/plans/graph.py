"""Represent a plan as a directed graph of sources, products and tasks."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.bloom import bloom_anti_join
from cutover.functions.constants import look_up
from cutover.functions.joins import splittable_join, union_all
from cutover.functions.statuses import status_or_ready
from cutover.plans.plan import OWNER_KEY, Plan
from cutover.plans.progress import Progress
from cutover.sources.step_fields import CUSTOM_FIELDS
from cutover.storage.scratch import materialize
from cutover.vocabulary import (
    EDGE_ENDPOINT_TYPES,
    OWNER_TYPES,
    PRODUCT,
    PRODUCT_TASK,
    SOURCE,
    SOURCE_PRODUCT,
    SOURCE_TASK,
    TASK,
    TASK_DEPENDENCY,
)

VERTEX_KEY = ("type", "name")
EDGE_KEY = ("type", "source", "target")


@dataclass(frozen=True)
class Graph:
    """A directed graph with ``vertices`` keyed by ``VERTEX_KEY`` and ``edges`` by ``EDGE_KEY``.

    Vertices of different types may share a name; an edge's type determines its endpoint types.
    """

    vertices: DataFrame
    edges: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """Both DataFrames, keyed by their table names in storage."""
        return {"vertices": self.vertices, "edges": self.edges}

    def of_types(self, vertex_types: Collection[str]) -> "Graph":
        """Return the subgraph induced by the vertices of the given types."""
        edge_types = [
            name
            for name, endpoint_types in EDGE_ENDPOINT_TYPES.items()
            if set(endpoint_types) <= set(vertex_types)
        ]
        return Graph(
            self.vertices.filter(F.col("type").isin(*vertex_types)),
            self.edges.filter(F.col("type").isin(edge_types)),
        )

    def without_links(self) -> "Graph":
        """Drop source-to-product edges, so sources reach their products only through tasks."""
        return Graph(self.vertices, self.edges.filter(F.col("type") != SOURCE_PRODUCT))

    def edges_at(
        self, endpoint: str, vertices: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join the edges to ``vertices`` on their ``"source"`` or ``"target"`` endpoint."""
        endpoint_index = ("source", "target").index(endpoint)
        endpoint_type = look_up(
            F.col("type"),
            {
                name: types[endpoint_index]
                for name, types in EDGE_ENDPOINT_TYPES.items()
            },
        )
        endpoint_vertices = vertices.withColumnsRenamed(
            {"type": "end_type", "name": endpoint}
        )
        edges = self.edges.withColumn("end_type", endpoint_type)
        return splittable_join(
            edges, endpoint_vertices, ["end_type", endpoint], how
        ).drop("end_type")

    def induced(self, vertex_keys: DataFrame) -> "Graph":
        """Return the vertices in ``vertex_keys`` and every edge with both endpoints in it."""
        vertex_keys = materialize(vertex_keys.select(*VERTEX_KEY))
        vertices = self.vertices.join(vertex_keys, list(VERTEX_KEY), "semi")
        outgoing = Graph(vertices, self.edges_at("source", vertex_keys, "semi"))
        return Graph(vertices, outgoing.edges_at("target", vertex_keys, "semi"))

    def without(self, other: "Graph") -> "Graph":
        """Return the vertices and edges not in ``other``, shuffling only its overlapping rows."""
        return Graph(
            bloom_anti_join(self.vertices, other.vertices, VERTEX_KEY),
            bloom_anti_join(self.edges, other.edges, EDGE_KEY),
        )

    def rows(self, *leading_columns: str) -> DataFrame:
        """Union vertices and edges, tagged by ``kind``; an edge's source is stored in ``name``."""
        vertices = self.vertices.withColumn("kind", F.lit("vertex"))
        edges = self.edges.withColumnRenamed("source", "name").withColumn(
            "kind", F.lit("edge")
        )
        key_columns = [*leading_columns, "kind", "type", "name", "target"]
        attributes = [
            column for column in self.vertices.columns if column not in key_columns
        ]
        return union_all([vertices, edges]).select(*key_columns, *attributes)


def build_plan_graph(plan: Plan, custom_fields: bool = False) -> Graph:
    """Build the graph of all vertices and all four edge types, with a null task ``status``.

    With ``custom_fields``, tasks include their steps' custom fields, if the template has any.
    """
    return _build_graph(plan, plan.tasks, F.lit(None).cast("string"), custom_fields)


def build_progress_graph(
    progress: Progress, mark_ready: bool = False, custom_fields: bool = False
) -> Graph:
    """Build the plan graph with reported statuses, optionally marking startable tasks ``ready``."""
    if mark_ready:
        return _build_graph(
            progress.plan, progress.tasks, status_or_ready(), custom_fields
        )
    return _build_graph(
        progress.plan, progress.reported_tasks, F.col("reported"), custom_fields
    )


def build_source_product_graph(plan: Plan) -> Graph:
    """Build the bipartite graph of sources and the products they feed."""
    return build_plan_graph(plan).of_types(OWNER_TYPES)


def full_graph(plan: Plan) -> Graph:
    """Build the plan graph without direct source-to-product edges."""
    return build_plan_graph(plan).without_links()


def build_task_graph(progress: Progress) -> Graph:
    """Build the task dependency graph, with reported statuses."""
    return build_progress_graph(progress).of_types([TASK])


def build_open_work_graph(progress: Progress) -> Graph:
    """Build the subgraph induced by the open tasks and their owners, with key columns only.

    It is built directly from the open tasks, so edges of completed tasks are never generated.
    """
    plan, tasks = progress.plan, progress.open_tasks
    owner_graph = build_source_product_graph(plan).induced(
        tasks.select(*OWNER_KEY).distinct().toDF(*VERTEX_KEY)
    )
    return Graph(
        owner_graph.vertices.select(*VERTEX_KEY).union(
            tasks.select(F.lit(TASK), "id_task")
        ),
        owner_graph.edges.unionByName(
            _build_task_edges(tasks, plan.dependencies_among(tasks))
        ),
    )


def build_template_graph(steps: DataFrame, *template_key: str) -> Graph:
    """Build a graph with one task vertex per step, ignoring dependencies on undefined steps.

    ``template_key`` names the columns that identify a template when ``steps`` holds several.
    """
    step_id = F.col("id_task")
    key_columns = F.lit(TASK).alias("type"), step_id.alias("name")
    edges = steps.select(
        *template_key,
        F.lit(TASK_DEPENDENCY).alias("type"),
        F.explode("depends_on").alias("source"),
        step_id.alias("target"),
    )
    valid_edges = edges.join(
        steps.select(*template_key, step_id.alias("source")),
        [*template_key, "source"],
        "semi",
    )
    return Graph(
        steps.select(*template_key, *key_columns, "description", "type_task"),
        valid_edges.select(edges.columns).distinct(),
    )


def owner_vertices(owners: DataFrame) -> DataFrame:
    """Return the source and product vertices."""
    return owners.select(
        *OWNER_KEY, "name_product", "status_product"
    ).withColumnsRenamed(dict(zip(OWNER_KEY, VERTEX_KEY, strict=True)))


def task_vertices(tasks: DataFrame, status: Column) -> DataFrame:
    """Return the task vertices, including the custom fields column if present."""
    key_columns = F.lit(TASK).alias("type"), F.col("id_task").alias("name")
    custom_columns = [column for column in tasks.columns if column == CUSTOM_FIELDS]
    return tasks.select(
        *key_columns, "description", *OWNER_KEY, status.alias("status"), *custom_columns
    )


def source_product_edges(links: DataFrame) -> DataFrame:
    """Return an edge from each source to every product that lists it."""
    return _build_edges(SOURCE_PRODUCT, links, "source", "id_product")


def source_task_edges(tasks: DataFrame) -> DataFrame:
    """Return an edge from each source to each of its tasks."""
    return _build_edges(
        SOURCE_TASK, tasks.filter(F.col("type_task") == SOURCE), "worked_on", "id_task"
    )


def product_task_edges(tasks: DataFrame) -> DataFrame:
    """Return an edge from each product task to its product, which is a sink of the graph."""
    return _build_edges(
        PRODUCT_TASK,
        tasks.filter(F.col("type_task") == PRODUCT),
        "id_task",
        "worked_on",
    )


def task_dependency_edges(dependencies: DataFrame) -> DataFrame:
    """Return an edge from each prerequisite to its dependent task."""
    return _build_edges(TASK_DEPENDENCY, dependencies, "prerequisite", "id_task")


def _build_edges(
    edge_type: str, df: DataFrame, source_column: str, target_column: str
) -> DataFrame:
    return df.select(F.lit(edge_type), source_column, target_column).toDF(*EDGE_KEY)


def _build_task_edges(tasks: DataFrame, dependencies: DataFrame) -> DataFrame:
    return union_all(
        [
            source_task_edges(tasks),
            product_task_edges(tasks),
            task_dependency_edges(dependencies),
        ]
    )


def _build_graph(
    plan: Plan, tasks: DataFrame, status: Column, custom_fields: bool
) -> Graph:
    """Union the parts without deduplicating: each is already distinct, and their types differ."""
    tasks = plan.with_custom_fields(tasks) if custom_fields else tasks
    return Graph(
        union_all([owner_vertices(plan.owners), task_vertices(tasks, status)]),
        union_all(
            [
                source_product_edges(plan.links),
                _build_task_edges(plan.tasks, plan.dependencies),
            ]
        ),
    )
