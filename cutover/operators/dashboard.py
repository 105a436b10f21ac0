"""Aggregate tables for the progress dashboard's charts.

Each function takes tasks with ``type_task``, ``related_to`` and ``status``, such as the task report.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.ordering import add_row_number
from cutover.functions.statuses import percentage, status_sort_keys
from cutover.storage.scratch import materialize

ALL_TYPES = "ALL"
TOTAL_LABEL = "Total"
CHART_COLUMNS = ("chart", "type_task", "label", "status", "n_tasks", "pct", "sort_no")


def compute_status_totals(tasks: DataFrame) -> DataFrame:
    """Count tasks per status, numbering the rows in display order."""
    return _sum_by_status(_count_tasks(tasks))


def compute_status_share(tasks: DataFrame) -> DataFrame:
    """Return the count and percentage of each status per task type, numbered in display order."""
    return _compute_shares(_count_tasks(tasks, "type_task"))


def update_status_share(shares: DataFrame, changed_tasks: DataFrame) -> DataFrame:
    """Update ``compute_status_share`` output for tasks moving from ``old_status`` to ``status``."""
    decrements = changed_tasks.select("type_task", "old_status", F.lit(-1))
    increments = changed_tasks.select("type_task", "status", F.lit(1))
    counts = (
        shares.select("type_task", "status", "n_tasks")
        .union(decrements)
        .union(increments)
    )
    totals = counts.groupBy("type_task", "status").agg(
        F.sum("n_tasks").alias("n_tasks")
    )
    return _compute_shares(totals.filter(F.col("n_tasks") > 0))


def count_status_by_owner(tasks: DataFrame, descending: bool = False) -> DataFrame:
    """Count tasks per source or product name and status, numbered per type by name, nulls first."""
    return _number_by_owner(_count_tasks(tasks, "type_task", "related_to"), descending)


def build_chart_tables(tasks: DataFrame) -> dict[str, DataFrame]:
    """Build the three chart tables with ``CHART_COLUMNS`` from one aggregation of ``tasks``."""
    counts = materialize(_count_tasks(tasks, "type_task", "related_to"))
    null_pct = F.lit(None).cast("double")
    total_label = F.lit(TOTAL_LABEL)
    charts = {
        "overall": _sum_by_status(counts).withColumns(
            {"type_task": F.lit(ALL_TYPES), "label": total_label, "pct": null_pct}
        ),
        "share": _compute_shares(counts).withColumn("label", total_label),
        "owner": _number_by_owner(counts, descending=True).withColumns(
            {"label": F.col("related_to"), "pct": null_pct}
        ),
    }
    return {
        name: df.withColumn("chart", F.lit(name)).select(*CHART_COLUMNS)
        for name, df in charts.items()
    }


def _count_tasks(tasks: DataFrame, *keys: str) -> DataFrame:
    return tasks.groupBy(*keys, "status").agg(F.count("*").alias("n_tasks"))


def _sum_by_status(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum counts by ``keys`` and status; the result is small enough for a window function."""
    sort_no = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*status_sort_keys())
    )
    totals = counts.groupBy(*keys, "status").agg(F.sum("n_tasks").alias("n_tasks"))
    return totals.withColumn("sort_no", sort_no.cast("bigint"))


def _compute_shares(counts: DataFrame) -> DataFrame:
    pct = percentage("n_tasks", F.sum("n_tasks").over(Window.partitionBy("type_task")))
    shares = _sum_by_status(counts, "type_task")
    return shares.select("type_task", "status", "n_tasks", pct.alias("pct"), "sort_no")


def _number_by_owner(counts: DataFrame, descending: bool) -> DataFrame:
    name_order = (F.desc_nulls_first if descending else F.asc_nulls_first)("related_to")
    return add_row_number(
        counts, ["type_task"], [name_order, *status_sort_keys()], "sort_no"
    )
