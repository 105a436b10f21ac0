"""Task tables that are maintained incrementally, one delivery at a time.

Each row stores the log position of its latest update. Merges are therefore idempotent, and the
result does not depend on how the log is batched or on the order in which batches arrive.

An id that is not, or no longer, in the plan keeps its latest update in a *dormant* row, hidden from
readers. This lets a table absorb catalogue and template changes without replaying the log.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import create_literal_df
from cutover.functions.joins import broadcast_if_small, splittable_join, union_all
from cutover.functions.sets import content_digest
from cutover.functions.statuses import done_count_delta, is_done, report_status
from cutover.jobs.plan_index import PlanChange, PlanIndex
from cutover.plans import catalog as catalogs
from cutover.plans import updates as log
from cutover.plans.plan import (
    OWNER_KEY,
    Plan,
    require_distinct_ids,
    generate_dependencies,
    generate_tasks,
)
from cutover.plans.progress import Progress
from cutover.plans.updates import POSITION_COLUMNS
from cutover.session import run_concurrently
from cutover.sources.schemas import UPDATES
from cutover.storage.outputs import Output
from cutover.storage.scratch import COMPACT_CODEC, as_table, materialize
from cutover.storage.stored_table import StoredTable, commit_atomically
from cutover.vocabulary import WAITING

# A delivery that updates this fraction of the tasks affects most of them once dependents are counted.
# The report is then joined with the delivery and fully rewritten, which avoids key lookups.
SWEEP_SHARE = 0.25

_NeighbourLookup = Callable[[DataFrame], DataFrame]

_REPORTED_COLUMNS = ("reported", *POSITION_COLUMNS)
# Columns needed to detect that a task was completed or reopened, and to find its dependents.
_TASK_STATE_COLUMNS = (*OWNER_KEY, "step", "reported")
# Task columns derived from the plan. All of them are null in a dormant row.
_PLAN_COLUMNS = ("step", "description", *OWNER_KEY, "related_to", "n_prerequisites")
_STATUS_SCHEMA = (
    "id_task string, status string, batch_seq bigint, row_seq bigint, dormant boolean"
)
_REPORT_SCHEMA = (
    "id_task string, step string, description string, type_task string, worked_on string,"
    " related_to string, status string, reported string, batch_seq bigint, row_seq bigint,"
    " n_prerequisites bigint, n_done_prerequisites bigint"
)


class StoredStatuses:
    """A table of the latest reported status of each task in a plan, without derived statuses."""

    def __init__(self, plan: Plan, output: Output):
        self.plan = plan
        self.output = output
        self.table = output.bucketed_table("statuses", _STATUS_SCHEMA, ["id_task"])

    def read(self) -> DataFrame:
        """Return the current task statuses, excluding dormant rows."""
        return self.table.read().filter(F.isnull("dormant")).drop("dormant")

    def initialize(self) -> None:
        """Write the plan's tasks. If the table exists, upsert only added and removed tasks."""
        tasks = self.plan.materialized.tasks.select("id_task", "step")
        if not self.table.exists():
            self.table.replace(tasks)
            return
        stored = self.table.read().withColumn("was_planned", F.isnull("dormant"))
        joined = stored.join(tasks, "id_task", "full")
        changed = joined.filter(
            F.col("was_planned").eqNullSafe(True) != F.isnotnull("step")
        )
        changed = materialize(
            changed.withColumn("dormant", F.when(F.isnull("step"), True))
        )
        if not changed.isEmpty():
            self.table.upsert(changed, "plan")

    def merge(self, updates: DataFrame, name: str) -> None:
        """Merge the delivery ``name``, unless it was already committed with identical rows."""
        updates = UPDATES.conform(updates)
        label = f"{content_digest(updates.select(*POSITION_COLUMNS, 'task', 'status'))}-{name}"
        if self.table.has(label):
            return
        dormant = F.nvl2("stored", "stored.dormant", F.lit(True))
        latest = self.table.alongside(log.get_last_reports(updates), updates.count())
        latest = _join_stored_state(latest, self.table, "dormant").withColumn(
            "dormant", dormant
        )
        _quarantine_unmatched_updates(
            updates, latest.filter("dormant"), self.output.for_delivery(name)
        )
        self.table.upsert(
            latest.filter(_is_newer_than_stored()).withColumnRenamed(
                "reported", "status"
            ),
            label,
        )


class StoredReport:
    """The incrementally maintained task report, including readiness.

    Each task stores a count of its completed prerequisites. Status updates rewrite only the updated
    tasks and the direct dependents of completed or reopened tasks, found through a ``PlanIndex``.
    Catalogue updates rewrite only the tasks that they add, remove or modify. Neither reads the full
    catalogue, so a job that only merges deliveries does not need to call ``initialize`` again.

    At or above ``SWEEP_SHARE``, a delivery changes the same rows but writes a full new snapshot.
    """

    def __init__(self, plan: Plan, output: Output):
        self.plan = plan
        self.output = output
        self.table = output.bucketed_table("report", _REPORT_SCHEMA, ["id_task"])
        self.index = PlanIndex(output)

    def read(self) -> DataFrame:
        """Return the current report, excluding dormant rows."""
        return self.table.read().filter(F.isnotnull("step"))

    def initialize(self, updates: DataFrame | None = None) -> None:
        """Build the report from the updates so far, or sync an existing report with the plan.

        A changed catalogue is diffed and only the affected tasks are rewritten. A changed template
        affects all tasks, so the report is rebuilt from the latest reported statuses that it stores.
        """
        if not self.table.exists():
            self._rebuild(
                None
                if updates is None
                else log.get_last_reports(UPDATES.conform(updates))
            )
        elif self._has_this_template():
            self._revise(self.plan.materialized, "catalog", is_whole=True)
        else:
            self._rebuild(
                self.table.read()
                .select("id_task", *_REPORTED_COLUMNS)
                .dropna(subset=POSITION_COLUMNS)
            )

    def merge(self, updates: DataFrame, name: str) -> DataFrame:
        """Merge the delivery ``name`` and return the tasks whose status changed.

        ``cause`` indicates whether the task's own reported status changed or only a prerequisite's.
        """
        changed = self.apply(updates, name).filter(
            F.col("status") != F.col("old_status")
        )
        return changed.select(
            "id_task", "old_status", F.col("status").alias("new_status"), "cause"
        )

    def apply(self, updates: DataFrame, name: str) -> DataFrame:
        """Like ``merge``, but return all affected tasks, each with its ``old_status``."""
        self._require_this_template()
        updates = UPDATES.conform(updates)
        latest = self.table.alongside(log.get_last_reports(updates), updates.count())
        rewrite_threshold = max(
            SWEEP_SHARE * self.table.n_versions(), self.table.min_bucket_rows
        )
        write = self._sweep if latest.count() >= rewrite_threshold else self._patch
        return write(updates, latest, name).drop("stored").filter(F.isnotnull("step"))

    def merge_catalog(self, catalog_rows: DataFrame, name: str) -> DataFrame:
        """Upsert the delivered catalogue rows by product and return the tasks written.

        ``old_status`` is null for a new task and ``status`` is null for a removed one. Updates
        received earlier for a new task take effect. Merging the same rows again is a no-op.
        """
        self._require_this_template()
        delivery = Plan(catalog_rows, self.plan.template)
        invalid_rows = catalogs.rows_without_id(delivery.catalog)
        self.output.for_delivery(name).quarantine("catalog_rows", invalid_rows)
        return self._revise(delivery.materialized, name, is_whole=False)

    def _label(self, name: str = "") -> str:
        return f"{self.plan.template.digest}-{name}"

    def _has_this_template(self) -> bool:
        return (self.index.owners.last_label() or "").startswith(self._label())

    def _require_this_template(self) -> None:
        if not self._has_this_template():
            raise RuntimeError(
                f"initialize the report in {self.output.folder} for this template"
            )

    def _rebuild(self, reported: DataFrame | None) -> None:
        plan = self.plan.materialized
        if reported is None:
            initial_state = {"status": F.lit(WAITING), "n_done_prerequisites": F.lit(0)}
            rows = plan.tasks.withColumns(initial_state)
        else:
            reported = as_table(reported, "reported", COMPACT_CODEC)
            progress = Progress(
                plan, create_literal_df(plan.spark, [], **UPDATES.columns), reported
            )
            unknown_ids = broadcast_if_small(plan.unknown(reported.select("id_task")))
            dormant = reported.join(unknown_ids, "id_task", "semi")
            tasks = progress.materialized().tasks
            rows = union_all(
                [tasks, dormant.withColumn("n_done_prerequisites", F.lit(0))]
            )
        table_writes = (self.table, rows), *self.index.contents(
            PlanChange.from_nothing(plan)
        )
        commit_atomically(StoredTable.replace, self._label("plan"), *table_writes)

    def _patch(self, updates: DataFrame, latest: DataFrame, name: str) -> DataFrame:
        """Look up and upsert only the tasks affected by a delivery."""
        latest = _join_stored_state(latest, self.table, *_TASK_STATE_COLUMNS)
        is_large_batch = self.table.is_many(n_tasks := latest.count())
        neighbour_lookup = (
            self.index.joined_to_neighbours
            if is_large_batch
            else self.index.with_neighbours
        )
        task_changes, _ = run_concurrently(
            self.plan.spark,
            lambda: self.table.alongside(self._news(latest, neighbour_lookup), n_tasks),
            lambda: self._quarantine_unknown(updates, _get_done_changes(latest), name),
        )
        tasks = self.table.look_up(task_changes, keep_missing=True)
        updated = _apply_task_updates(tasks.withColumn("planned", F.col("stored")))
        self.table.upsert(updated, name, task_changes.count())
        return updated

    def _sweep(self, updates: DataFrame, latest: DataFrame, name: str) -> DataFrame:
        """Join a delivery with all tasks and rewrite the table, without shuffling the stored rows."""
        stored = self.table.read().select("id_task", F.struct("*").alias("stored"))
        stored_state = stored.withColumn(
            "stored", _stored(*POSITION_COLUMNS, *_TASK_STATE_COLUMNS)
        )
        done_changes = as_table(
            _get_done_changes(latest.join(stored_state, "id_task", "left")),
            "flips",
            COMPACT_CODEC,
        )
        count_deltas = self._nudges(done_changes, self.index.joined_to_neighbours)
        report = F.when(
            F.col("is_delivered") & _is_newer_than_stored(),
            F.struct(*_REPORTED_COLUMNS),
        )
        tasks = (
            stored.join(
                self.table.alongside(count_deltas, latest.count()), "id_task", "left"
            )
            .join(latest.withColumn("is_delivered", F.lit(True)), "id_task", "full")
            .withColumns({"report": report, "planned": F.col("stored")})
        )
        n_rows = stored.count() + done_changes.filter("is_new").count()
        self.output.after_checks(
            lambda: self._quarantine_unknown(updates, done_changes, name),
            lambda: self.table.replace(
                _apply_task_updates(tasks), name, n_rows, is_placed=True
            ),
        )
        return _apply_task_updates(
            tasks.filter(F.isnotnull("report") | F.isnotnull("change"))
        )

    def _quarantine_unknown(
        self, updates: DataFrame, done_changes: DataFrame, name: str
    ) -> None:
        _quarantine_unmatched_updates(
            updates,
            done_changes.filter(F.isnull("step")),
            self.output.for_delivery(name),
        )

    def _news(self, latest: DataFrame, neighbour_lookup: _NeighbourLookup) -> DataFrame:
        """Return each affected task's new ``report`` and the ``change`` in its completed prerequisites."""
        reports = latest.filter(_is_newer_than_stored()).select(
            "id_task", F.struct(*_REPORTED_COLUMNS).alias("report")
        )
        return reports.join(
            self._nudges(_get_done_changes(latest), neighbour_lookup), "id_task", "full"
        )

    def _nudges(
        self, done_changes: DataFrame, neighbour_lookup: _NeighbourLookup
    ) -> DataFrame:
        changed_tasks = done_changes.filter(F.col("change") != 0).drop("is_new")
        dependents = self.plan.follow(changed_tasks, neighbour_lookup)
        return dependents.groupBy("id_task").agg(F.sum("change").alias("change"))

    def _revise(self, delivery: Plan, name: str, is_whole: bool) -> DataFrame:
        change = self.index.compare(delivery, is_whole)
        template = delivery.template
        planned_tasks = delivery.tasks_of(change.owners.filter(F.col("sign") >= 0))
        if template.ids_can_collide():
            existing_tasks = self.table.look_up(planned_tasks.select("id_task")).select(
                "stored.*"
            )
            other_owner_tasks = existing_tasks.dropna(subset="step").join(
                change.owners, list(OWNER_KEY), "anti"
            )
            require_distinct_ids(
                template, union_all([planned_tasks, other_owner_tasks])
            )

        removed_ids = generate_tasks(
            template, change.owners.filter(F.col("sign") < 0)
        ).select("id_task")
        task_changes = (
            planned_tasks.select("id_task", F.struct(*_PLAN_COLUMNS).alias("planned"))
            .join(removed_ids, "id_task", "full")
            .join(self._rewiring(change), "id_task", "left")
        )
        tasks = self.table.look_up(
            as_table(task_changes, "news", COMPACT_CODEC), keep_missing=True
        )
        updated = _apply_task_updates(tasks.withColumn("report", F.lit(None)))
        is_unchanged = F.struct(*tasks.select("stored.*").columns).eqNullSafe(
            F.col("stored")
        )
        changed_tasks = as_table(
            updated.filter(~is_unchanged).drop("stored", "cause"),
            "touched",
            COMPACT_CODEC,
        )
        if not change.owners.isEmpty():
            table_writes = (self.table, changed_tasks), *self.index.contents(change)
            commit_atomically(StoredTable.upsert, self._label(name), *table_writes)
        return changed_tasks

    def _rewiring(self, change: PlanChange) -> DataFrame:
        """Return each task's ``change`` in completed prerequisites from added or removed dependencies."""

        def get_signed_dependencies(sign: int) -> DataFrame:
            owners, links = (df.filter(F.col("sign") == sign) for df in change)
            dependencies = generate_dependencies(self.plan.template, owners, links)
            return dependencies.withColumn("sign", F.lit(sign))

        dependency_changes = get_signed_dependencies(1).union(
            get_signed_dependencies(-1)
        )
        prerequisite_ids = materialize(
            dependency_changes.select(F.col("prerequisite").alias("id_task")).distinct()
        )
        done_ids = (
            self.table.look_up(prerequisite_ids)
            .filter(is_done("stored.reported"))
            .select("id_task")
        )
        done_dependencies = splittable_join(
            dependency_changes, done_ids.toDF("prerequisite"), ["prerequisite"], "semi"
        )
        return done_dependencies.groupBy("id_task").agg(F.sum("sign").alias("change"))


def _join_stored_state(
    latest: DataFrame, table: StoredTable, *columns: str
) -> DataFrame:
    """Join the latest update for each id with its ``stored`` log position and ``columns``."""
    joined = table.look_up(latest, keep_missing=True)
    stored = F.when(F.isnotnull("stored.id_task"), _stored(*POSITION_COLUMNS, *columns))
    return table.alongside(joined.withColumn("stored", stored), latest.count())


def _stored(*columns: str) -> Column:
    return F.struct(*(F.col("stored")[column].alias(column) for column in columns))


def _is_newer_than_stored() -> Column:
    return F.isnull("stored.batch_seq") | (log.position() > _stored(*POSITION_COLUMNS))


def _get_done_changes(latest: DataFrame) -> DataFrame:
    """Return completed or reopened tasks with their ``change``, plus ids that are not in the plan."""
    return latest.select(
        "id_task",
        *(f"stored.{column}" for column in (*OWNER_KEY, "step")),
        F.when(
            _is_newer_than_stored(), done_count_delta("stored.reported", "reported")
        ).alias("change"),
        F.isnull("stored").alias("is_new"),
    ).filter((F.col("change") != 0) | F.isnull("step"))


def _apply_task_updates(tasks: DataFrame) -> DataFrame:
    """Apply the ``planned`` columns, any new ``report`` and the count ``change`` to ``stored`` rows."""
    report = F.coalesce("report", _stored(*_REPORTED_COLUMNS))
    n_done = F.zeroifnull("stored.n_done_prerequisites") + F.zeroifnull("change")
    is_report_unchanged = report["reported"].eqNullSafe(F.col("stored.reported"))
    return tasks.select(
        "id_task",
        *(f"planned.{column}" for column in _PLAN_COLUMNS),
        *(report[column].alias(column) for column in _REPORTED_COLUMNS),
        n_done.alias("n_done_prerequisites"),
        F.col("stored.status").alias("old_status"),
        F.when(is_report_unchanged, "derived").otherwise("reported").alias("cause"),
        "stored",
    ).withColumn("status", F.when(F.isnotnull("step"), report_status()))


def _quarantine_unmatched_updates(
    updates: DataFrame, unmatched_tasks: DataFrame, output: Output
) -> None:
    output.quarantine(
        "updates", log.filter_null_or_matching_tasks(updates, unmatched_tasks)
    )
