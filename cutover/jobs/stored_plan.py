"""Validate inputs, persist the plan graph and extend it incrementally."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.errors import InputError
from cutover.functions.bloom import bloom_filter_rows
from cutover.functions.constants import create_literal_df
from cutover.functions.joins import union_all
from cutover.functions.sets import content_digest
from cutover.plans import catalog as catalogs
from cutover.plans import validation
from cutover.plans.graph import (
    VERTEX_KEY,
    Graph,
    build_plan_graph,
    build_progress_graph,
    build_source_product_graph,
)
from cutover.plans.plan import OWNER_KEY, Plan, require_distinct_ids
from cutover.plans.progress import Progress
from cutover.plans.template import Template
from cutover.session import run_concurrently
from cutover.sources.schemas import CATALOG, UPDATES
from cutover.storage.exports import read_graph
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize
from cutover.vocabulary import OWNER_TYPES, PRODUCT, SOURCE_PRODUCT, TASK

TEMPLATE_TABLE = "template"


def validate_inputs(plan: Plan, updates: DataFrame, output: Output) -> DataFrame:
    """Write the ``findings`` table. In strict mode, raise on any not in ``HARMLESS_PROBLEMS``."""
    findings = output.write("findings", validation.all_findings(plan, updates))
    if output.strict:
        first_error = findings.filter(
            ~F.col("problem").isin(*validation.HARMLESS_PROBLEMS)
        ).first()
        if first_error is not None:
            raise InputError(
                f"see {output.path('findings')}, for example {first_error.asDict()}"
            )
    return findings


def screen_inputs(progress: Progress, output: Output) -> None:
    """Quarantine invalid input rows and report structural problems in the plan."""
    plan = progress.plan
    run_concurrently(
        plan.spark,
        lambda: output.quarantine(
            "catalog_rows", catalogs.rows_without_id(plan.catalog)
        ),
        lambda: output.quarantine("updates", progress.unknown_updates()),
        lambda: output.quarantine("structure", validation.validate_structure(plan)),
    )


def load_plan(progress: Progress, output: Output) -> Graph:
    """Check the inputs, then write the template and the full graph in a single commit.

    Tasks include their reported statuses and any ``custom_fields`` defined on their steps.
    """

    def write_plan() -> Graph:
        graph = build_progress_graph(progress, custom_fields=True)
        steps = progress.plan.template.to_table(output.spark, custom_fields=True)
        vertices, edges, _ = output.write_together(
            {**graph.tables, TEMPLATE_TABLE: steps}
        )
        return Graph(vertices, edges)

    return output.after_checks(lambda: screen_inputs(progress, output), write_plan)


def load_plan_if_changed(
    plan: Plan, updates: DataFrame, output: Output
) -> Progress | None:
    """Run ``load_plan`` unless the last load had identical inputs, ignoring later plan changes.

    Returns the stored progress, or None if the load was skipped.
    """
    inputs = (plan.catalog.select(*CATALOG.required), updates.select(*UPDATES.required))
    digests = run_concurrently(
        output.spark, *(partial(content_digest, df) for df in inputs)
    )
    fingerprint = "-".join(map(str, [plan.template.digest, *digests]))
    loads = output.stored_table("loads", "origin string", ["origin"])
    if loads.last_label() == fingerprint:
        return None
    load_plan(progress := Progress(plan, updates).materialized(), output)
    loads.replace(
        create_literal_df(output.spark, [(fingerprint,)], origin="string"), fingerprint
    )
    return progress


def read_stored_template(output: Output) -> Template | None:
    """Read the stored plan's template; None if there is no plan or only an exported graph."""
    if not output.locations(TEMPLATE_TABLE):
        return None
    return Template.from_table(output.read(TEMPLATE_TABLE))


def read_plan(output: Output, template: Template | None = None) -> Plan:
    """Read the stored plan, including later additions, optionally overriding its template."""
    stored_graph = read_graph(output)
    template = template or read_stored_template(output)
    products = stored_graph.vertices.filter(F.col("type") == PRODUCT).select(
        F.col("name").alias("id_product"), "name_product", "status_product"
    )
    links = stored_graph.edges.filter(F.col("type") == SOURCE_PRODUCT).select(
        F.col("target").alias("id_product"), F.col("source").alias("source_systems")
    )
    return Plan(union_all([products, links]), template)


def extend_plan(addition: Plan, output: Output) -> Graph:
    """Append the new vertices and edges of ``addition`` to the stored graph and return them.

    Every vertex and edge derives from one owner or one link, so only those are compared, and the
    stored graph ends up covering both catalogues. A Bloom filter built from the addition keeps the
    rest of the stored plan out of the shuffle. Existing vertices keep their attributes. Vertices and
    edges are appended in a single commit.
    """
    stored_graph = read_graph(output)
    template = read_stored_template(output) or addition.template
    if template.digest != addition.template.digest:
        raise InputError(f"the plan in {output.folder} follows another template")
    addition = addition.with_template(template)
    if template.ids_can_collide():
        stored_tasks = stored_graph.vertices.filter(
            F.col("type") == TASK
        ).withColumnRenamed("name", "id_task")
        candidates = union_all(
            [
                bloom_filter_rows(stored_tasks, addition.tasks, ["id_task"]),
                addition.tasks,
            ]
        )
        require_distinct_ids(
            template, candidates.select("id_task", *OWNER_KEY).distinct()
        )

    delta = build_source_product_graph(addition).without(
        stored_graph.of_types(OWNER_TYPES)
    )
    owners = addition.owners.join(
        delta.vertices.select(*VERTEX_KEY).toDF(*OWNER_KEY), [*OWNER_KEY], "semi"
    )
    links = delta.edges.select("source", F.col("target").alias("id_product"))
    parts = run_concurrently(
        output.spark, lambda: materialize(owners), lambda: materialize(links)
    )
    added_graph = build_plan_graph(addition.with_parts(*parts), custom_fields=True)
    vertices = added_graph.vertices.to(stored_graph.vertices.schema)
    output.write_together({}, appended=Graph(vertices, added_graph.edges).tables)
    return added_graph
