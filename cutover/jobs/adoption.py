"""Migrate a stored plan to a draft template."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import broadcast_if_small, splittable_join
from cutover.functions.sets import content_digest
from cutover.jobs.custom_fields import Draft
from cutover.jobs.stored_plan import TEMPLATE_TABLE, read_plan
from cutover.plans.graph import build_progress_graph
from cutover.plans.progress import Progress
from cutover.plans.template import Template
from cutover.plans.updates import POSITION_COLUMNS
from cutover.session import run_concurrently
from cutover.sources.step_fields import CUSTOM_FIELDS
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize
from cutover.vocabulary import TASK

ADDED, REMOVED, KEPT = "added", "removed", "kept"
# Output schema of ``adopt_template``.
OUTCOME_COLUMNS = {
    "template_id": "bigint",
    "id_task": "string",
    "outcome": "string",
    "status": "string",
    "n_prerequisites": "bigint",
    CUSTOM_FIELDS: "string",
}

_OUTCOMES_TABLE = "adoption"
_ARCHIVE_TABLE = "archived_tasks"
_ARCHIVED_COLUMNS = (
    "description",
    "type_task",
    "worked_on",
    "reported",
    *POSITION_COLUMNS,
)


def adopt_template(
    draft: Draft, updates: DataFrame, output: Output, loaded: Progress | None = None
) -> DataFrame:
    """Migrate the plan stored by ``load_plan`` to a draft's steps and return each task's outcome.

    Sources, products and links are unchanged. Statuses come from ``updates``, so updates for
    previously unknown tasks take effect, and updates for tasks missing from the new plan are
    quarantined. Removed tasks are appended to ``archived_tasks`` with their last ``reported``
    status. The graph, template and archive are committed atomically, and are left unchanged if
    the draft is already active or its task ids would collide.

    Removed tasks are returned with their status and prerequisite count under the old template.
    All other tasks have those values under the draft, plus their custom fields as JSON.

    A caller that has just stored the plan with these updates can pass it as ``loaded`` to avoid
    aggregating the catalog and update log again.
    """
    if not _is_active_draft(draft, output):
        old = loaded or Progress(read_plan(output), updates)
        new = Progress(
            old.plan.with_template(draft.template), updates, old.reported
        ).materialized()
        is_unchanged_step = F.col("step").isin(
            _find_unchanged_steps(old.plan.template, draft.template)
        )
        old_tasks, new_tasks = (
            progress.tasks.filter(~is_unchanged_step) for progress in (old, new)
        )
        changes, _ = run_concurrently(
            output.spark,
            lambda: materialize(_compared(old_tasks, new_tasks, draft.template_id)),
            lambda: output.quarantine("updates", new.unknown_updates()),
        )
        steps = draft.template.to_table(output.spark, custom_fields=True)
        unchanged_tasks = new.tasks.filter(is_unchanged_step).withColumns(
            {
                "template_id": F.lit(draft.template_id).cast("bigint"),
                "outcome": F.lit(KEPT),
            }
        )
        diff_outcomes = changes.drop(*_ARCHIVED_COLUMNS)
        tables = {
            **build_progress_graph(new, custom_fields=True).tables,
            TEMPLATE_TABLE: steps.withColumn("template_id", F.lit(draft.template_id)),
            _OUTCOMES_TABLE: diff_outcomes.union(
                unchanged_tasks.select(diff_outcomes.columns)
            ),
        }
        removed_tasks = changes.filter(F.col("outcome") == REMOVED)
        archived_tasks = removed_tasks.select(
            "template_id", "id_task", *_ARCHIVED_COLUMNS
        )
        if output.locations(_ARCHIVE_TABLE):
            archived_tasks = archived_tasks.subtract(
                *output.read_together(_ARCHIVE_TABLE)
            )
        output.write_together(tables, appended={_ARCHIVE_TABLE: archived_tasks})
    return _with_custom_fields(output.read(_OUTCOMES_TABLE), output).select(
        *OUTCOME_COLUMNS
    )


def _with_custom_fields(outcomes: DataFrame, output: Output) -> DataFrame:
    """Add custom fields as JSON, serialized once per step.

    Outcomes stored without a ``step`` column fall back to a join with the task vertices.
    """
    fields_json = F.to_json(CUSTOM_FIELDS).alias(CUSTOM_FIELDS)
    if "step" not in outcomes.columns:
        tasks = output.read("vertices").filter(F.col("type") == TASK)
        fields = tasks.select(F.col("name").alias("id_task"), fields_json)
        return outcomes.join(fields, "id_task", "left")
    fields = output.read(TEMPLATE_TABLE).select(
        F.col("id_task").alias("step"), fields_json
    )
    return splittable_join(outcomes, broadcast_if_small(fields), ["step"], "left")


def _find_unchanged_steps(old: Template, new: Template) -> list[str]:
    """Return ids of steps that generate the same tasks in both templates and so need no diff."""
    old_types = {step.id: step.type_task for step in old.task_steps}
    return [
        step.id for step in new.task_steps if old_types.get(step.id) == step.type_task
    ]


def _is_active_draft(draft: Draft, output: Output) -> bool:
    """Check whether the draft is the stored template; false if it was edited since adoption."""

    def compute_digests(template: Template) -> tuple[str, int]:
        fields = template.custom_fields.withColumn(
            CUSTOM_FIELDS, F.to_json(CUSTOM_FIELDS)
        )
        return template.digest, content_digest(fields)

    (steps,) = output.read_together(TEMPLATE_TABLE)
    if "template_id" not in steps.columns:
        return False
    stored_template = Template.from_table(
        steps.filter(F.col("template_id") == draft.template_id)
    )
    return compute_digests(stored_template) == compute_digests(draft.template)


def _compared(old: DataFrame, new: DataFrame, template_id: int) -> DataFrame:
    state_columns = ("status", "n_prerequisites")
    old_state = old.select(
        "id_task", F.struct(*state_columns).alias("old"), *_ARCHIVED_COLUMNS
    )
    new_state = new.select("id_task", "step", F.struct(*state_columns).alias("new"))
    outcome = (
        F.when(F.isnull("old"), ADDED).when(F.isnull("new"), REMOVED).otherwise(KEPT)
    )
    return old_state.join(new_state, "id_task", "full").select(
        F.lit(template_id).cast("bigint").alias("template_id"),
        "id_task",
        outcome.alias("outcome"),
        *(F.coalesce("new", "old")[column].alias(column) for column in state_columns),
        "step",
        *_ARCHIVED_COLUMNS,
    )
