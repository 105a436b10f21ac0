"""Select a draft template and propagate the custom fields of its steps to tasks."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.errors import InputError
from cutover.functions.constants import typed_literal
from cutover.functions.joins import hint_if_small, splittable_join
from cutover.operators.drafts import validate_drafts
from cutover.plans.plan import OWNER_KEY, Plan
from cutover.plans.template import Template
from cutover.sources.step_fields import (
    CUSTOM_FIELDS,
    has_custom_fields,
    steps_with_fields,
)
from cutover.sources.template_files import parse_files
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize
from cutover.vocabulary import TASK


class Draft(NamedTuple):
    """A validated draft. ``leaves`` holds its flattened custom fields as ``(step, field, value)``.

    If no draft qualified, ``template_id`` is None and the template has no steps.
    """

    template_id: int | None
    template: Template
    leaves: DataFrame


def select_draft(
    files: DataFrame, template_id: int | None = None, like: Template | None = None
) -> Draft:
    """Return the draft with ``template_id``, which must exist and pass validation.

    Without an id, select the valid draft with custom fields that shares the most step ids with
    ``like``, breaking ties by the highest id.
    """
    if template_id is None:
        candidate_files = files.filter(has_custom_fields("file_text"))
    else:
        candidate_files = files.filter(F.col("template_id") == template_id)
    drafts = materialize(parse_files(candidate_files))
    step_ids = typed_literal(
        [step.id for step in like.steps] if like else [], "array<string>"
    )
    ranking_key = F.struct(
        F.size(F.array_intersect("steps.id_task", step_ids)), "template_id"
    )
    valid_drafts = drafts.join(validate_drafts(drafts), "template_id", "anti")
    selected_id = valid_drafts.agg(F.max_by("template_id", ranking_key)).first()[0]
    if selected_id is None and template_id is not None:
        raise InputError(f"template {template_id} is missing or has findings")
    steps = materialize(
        steps_with_fields(drafts.filter(F.col("template_id") == selected_id))
    )
    leaves = steps.select(F.col("id_task").alias("step"), F.inline_outer("leaves"))
    return Draft(selected_id, Template.from_table(steps), leaves.fillna({"field": ""}))


def write_custom_fields(
    files: DataFrame, catalog: DataFrame, output: Output, template_id: int | None = None
) -> DataFrame:
    """Write the task ``vertices`` for one of the template ``files``, with their ``custom_fields``.

    Custom fields are stored as one VARIANT object per task. The result has one row per task and
    leaf of that object, with its JSON Pointer as ``field`` and its ``value`` as a string. A task
    without custom fields has one row with an empty ``field``. Defaults to the highest-id valid
    template that has custom fields.
    """
    draft = select_draft(files, template_id)
    plan = Plan(catalog, draft.template)
    vertices = plan.with_custom_fields(plan.tasks).select(
        F.lit(draft.template_id).cast("bigint").alias("template_id"),
        F.lit(TASK).alias("type"),
        F.col("id_task").alias("name"),
        *("step", "description", *OWNER_KEY, "related_to", CUSTOM_FIELDS),
    )
    stored_tasks = output.write("vertices", vertices).withColumnRenamed(
        "name", "id_task"
    )
    task_fields = splittable_join(stored_tasks, hint_if_small(draft.leaves), ["step"])
    return task_fields.select("template_id", "id_task", *OWNER_KEY, "field", "value")
