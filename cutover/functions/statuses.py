"""Task status rules as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutover.functions.constants import look_up
from cutover.vocabulary import DONE, READY, STATUSES, WAITING

COUNT_COLUMNS = ("n_tasks", *(f"n_{status}" for status in STATUSES), "n_other")


def is_done(status_col: str) -> Column:
    """Check whether the column equals ``done`` exactly; false for null and ``Done``."""
    return F.col(status_col).eqNullSafe(DONE)


def done_count_delta(old_status_col: str, new_status_col: str) -> Column:
    """Return 1 if a task was completed, -1 if it was reopened, and 0 otherwise."""
    return is_done(new_status_col).cast("bigint") - is_done(old_status_col).cast(
        "bigint"
    )


def status_or_ready() -> Column:
    """Return the ``reported`` status, else ``ready`` if the task can start, else null.

    A task can start when it has prerequisites and all of them are done, according to the
    columns ``n_prerequisites`` and ``n_done_prerequisites``.
    """
    n_prerequisites = F.col("n_prerequisites")
    can_start = (n_prerequisites > 0) & (
        F.col("n_done_prerequisites") == n_prerequisites
    )
    return F.coalesce("reported", F.when(can_start, READY))


def report_status() -> Column:
    """Return the status shown in reports: ``status_or_ready``, defaulting to ``waiting``."""
    return F.coalesce(status_or_ready(), F.lit(WAITING))


def open_task_status(is_unblocked: Column) -> Column:
    """Compute ``report_status`` from a flag that is true when no prerequisite is open."""
    can_start = (F.col("n_prerequisites") > 0) & is_unblocked
    return F.coalesce("reported", F.when(can_start, READY).otherwise(WAITING))


def status_sort_keys() -> list[Column]:
    """Return sort keys for ``status``: standard statuses in display order, then all others."""
    display_order = {status: index for index, status in enumerate(STATUSES)}
    return [
        look_up(F.col("status"), display_order, "int").asc_nulls_last(),
        F.col("status"),
    ]


def status_counts() -> list[Column]:
    """Return the aggregates named in ``COUNT_COLUMNS``. ``status`` must be non-null."""
    status = F.col("status")
    counts = [
        F.count("*"),
        *(F.count_if(status == value) for value in STATUSES),
        F.count_if(~status.isin(*STATUSES)),
    ]
    return [
        count.alias(name) for count, name in zip(counts, COUNT_COLUMNS, strict=True)
    ]


def percentage(numerator: str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null when the denominator is 0."""
    return F.try_divide(F.col(numerator) * 100.0, denominator)
