"""Join reported statuses to a plan and build the task report.

To derive readiness, statuses are aggregated per owner and joined to the owners before these are
exploded into tasks. This avoids shuffling the tasks, which have several times as many rows and
are much wider.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import broadcast_if_small, splittable_join, union_all
from cutover.functions.statuses import is_done, report_status
from cutover.functions.text import join_list_cell
from cutover.plans import updates as log
from cutover.plans.plan import OWNER_KEY, TASK_ID_COLUMNS, Plan
from cutover.plans.prerequisite_lists import tasks_with_prerequisites
from cutover.plans.template import Direction
from cutover.session import run_concurrently
from cutover.sources.schemas import UPDATES
from cutover.storage.scratch import COMPACT_CODEC, as_table, materialize

REPORT_COLUMNS = (
    "id_task",
    "description",
    "type_task",
    "worked_on",
    "related_to",
    "status",
    "depends_on",
)

_LAST_REPORT_COLUMNS = ("reported", *log.POSITION_COLUMNS)
_AGGREGATED_COLUMNS = ("reports", "done_steps", "n_done_linked")


class Progress:
    """The current status of every task in a plan, given a log of status updates.

    The constructor materializes both inputs concurrently: the catalogue as owners and links, and
    the log as ``reported``, the latest status and position per ``id_task``. Pass ``reported`` to
    reuse it for another plan with the same log. Updates for tasks not in the plan are ignored.

    Set ``lazy`` when reading a single result once. This skips materialization, so the scans
    read only the columns that result needs.
    """

    def __init__(
        self,
        plan: Plan,
        updates: DataFrame,
        reported: DataFrame | None = None,
        lazy: bool = False,
    ):
        self.plan = plan
        self.updates = UPDATES.conform(updates)
        latest_reports = log.get_last_reports(self.updates)
        self.reported = latest_reports if reported is None else reported
        if not lazy:
            self.plan, self.reported = run_concurrently(
                plan.spark,
                lambda: plan.materialized,
                lambda: materialize(latest_reports) if reported is None else reported,
            )

    @cached_property
    def reported_owners(self) -> DataFrame:
        """The plan's owners with ``reports``, a map from step to that task's latest report."""
        return self._beside_owners(
            self._reports, reports=_collect_map_by_step("report")
        )

    @cached_property
    def owners(self) -> DataFrame:
        """``reported_owners`` with ``done_steps`` and ``n_done_linked``.

        ``n_done_linked`` maps each step to its number of done prerequisites at linked owners. Counts
        are partially aggregated before the shuffle, so even a task that depends on a third of all
        products causes no skew.
        """
        done_tasks = self._reports.filter(is_done("report.reported")).drop("report")
        done_counts = (
            self.plan.follow(done_tasks, links_only=True)
            .groupBy(*OWNER_KEY, "step")
            .count()
        )
        return self._beside_owners(
            union_all([self._reports, done_counts]),
            reports=_collect_map_by_step("report"),
            done_steps=F.collect_list(
                F.when(is_done("report.reported"), F.col("step"))
            ),
            n_done_linked=_collect_map_by_step("count"),
        )

    @cached_property
    def reported_tasks(self) -> DataFrame:
        """The plan's tasks with ``reported`` and its log position, without a derived status."""
        return self.plan.tasks.join(self.reported, "id_task", "left")

    @cached_property
    def open_tasks(self) -> DataFrame:
        """The ``reported_tasks`` that are not done, materialized."""
        tasks = self.reported_tasks.filter(~is_done("reported"))
        return materialize(
            tasks.select(*TASK_ID_COLUMNS, "n_prerequisites", "reported")
        )

    @cached_property
    def tasks(self) -> DataFrame:
        """``reported_tasks`` with ``n_done_prerequisites`` and the derived ``status``."""
        return self._with_status(self.plan.tasks_of(self.owners))

    def materialized(self) -> "Progress":
        """Return a copy with ``owners`` materialized, for jobs that read it several times."""
        return self._stored

    def among(self, owners: DataFrame) -> "Progress":
        """Return the subset for the owners listed in ``worked_on``, with those products' links.

        Its ``reported_tasks`` are correct, but readiness cannot be derived because prerequisites
        outside the subset are missing.
        """
        owner_ids = broadcast_if_small(owners.select("worked_on").distinct())
        links = splittable_join(
            self.plan.links, owner_ids.toDF("id_product"), ["id_product"], "semi"
        )
        owners = materialize(self.reported_owners.join(owner_ids, "worked_on", "semi"))
        return self._of_owners(
            self.plan.with_parts(owners.drop(*_AGGREGATED_COLUMNS), links), owners
        )

    def unknown_updates(self) -> DataFrame:
        """Return the updates that match no task in the plan."""
        return log.filter_unknown_tasks(self.updates, self.plan, named=self.reported)

    def report(self, max_prerequisites: int | None = None) -> DataFrame:
        """Build the task report, with ``depends_on`` as the sorted array of direct prerequisites.

        Set ``max_prerequisites`` to truncate the array for formats with a cell size limit.
        """
        plan = self.plan.with_parts(self._stored.owners, self._stored.plan.links)
        tasks = tasks_with_prerequisites(plan, max_prerequisites)
        return self._with_status(tasks).select(*REPORT_COLUMNS)

    @cached_property
    def _stored(self) -> "Progress":
        progress = self._of_owners(
            self.plan, as_table(self.owners, "owners", COMPACT_CODEC)
        )
        progress.owners, progress._stored = progress.reported_owners, progress
        return progress

    def _of_owners(self, plan: Plan, reported_owners: DataFrame) -> "Progress":
        progress = Progress(plan, self.updates, self.reported)
        progress.reported_owners = reported_owners
        progress.reported_tasks = _with_report(plan.tasks_of(reported_owners)).drop(
            *_AGGREGATED_COLUMNS
        )
        return progress

    @cached_property
    def _reports(self) -> DataFrame:
        resolved = self.plan.locate(self.reported).filter(F.isnotnull("type_task"))
        return resolved.select(
            *OWNER_KEY, "step", F.struct(*_LAST_REPORT_COLUMNS).alias("report")
        )

    def _beside_owners(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate ``df`` per owner and left-join the result to the plan's owners.

        Groups are small, as an owner has few rows per step. The owner id comes first in the join
        key so that sorts need fewer comparisons.
        """
        join_key = list(reversed(OWNER_KEY))
        agg_exprs = (column.alias(name) for name, column in aggregates.items())
        by_owner = df.repartition(*join_key).groupBy(*join_key).agg(*agg_exprs)
        owners = self.plan.owners
        return owners.join(by_owner.hint("merge"), join_key, "left").select(
            *owners.columns, *aggregates
        )

    def _with_status(self, tasks: DataFrame) -> DataFrame:
        same_owner_steps, _ = self.plan.adjacent_steps(Direction.UPSTREAM)
        n_same_owner = F.array_size(
            F.array_intersect(same_owner_steps, F.col("done_steps"))
        )
        n_linked = F.try_element_at("n_done_linked", F.col("step"))
        return (
            _with_report(tasks)
            .withColumn(
                "n_done_prerequisites",
                F.zeroifnull(n_same_owner) + F.zeroifnull(n_linked),
            )
            .withColumn("status", report_status())
            .drop(*_AGGREGATED_COLUMNS)
        )


def flatten_report(report: DataFrame) -> DataFrame:
    """Convert the report's ``depends_on`` to a string, for formats that do not support arrays."""
    is_array = ("depends_on", "array<string>") in report.dtypes
    return (
        report.withColumn("depends_on", join_list_cell("depends_on"))
        if is_array
        else report
    )


def _collect_map_by_step(column: str) -> Column:
    """Aggregate the column's non-null values into a map keyed by ``step``."""
    entry = F.when(F.isnotnull(column), F.struct("step", column))
    return F.map_from_entries(F.collect_list(entry))


def _with_report(tasks: DataFrame) -> DataFrame:
    report = F.try_element_at("reports", F.col("step"))
    report_cols = (report[column].alias(column) for column in _LAST_REPORT_COLUMNS)
    return tasks.select("id_task", *tasks.drop("id_task").columns, *report_cols)
