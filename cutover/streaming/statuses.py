"""Streaming jobs that maintain tables from status updates.

These jobs use no watermark: updates are ordered by position however late they arrive, and
duplicates can arrive at any time. See ``for_each_increment`` for the ``interval`` parameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import union_all
from cutover.jobs import landing
from cutover.jobs.stored_statuses import StoredReport
from cutover.operators import dashboard
from cutover.plans import updates as log
from cutover.plans.plan import Plan
from cutover.sources.workbooks import STATUS_SHEET
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize
from cutover.streaming.running import StreamingJob, for_each_increment
from cutover.streaming.watching import FolderStream

_POSITION_SCHEMA = "batch_seq bigint, row_seq bigint"
_LATEST_SCHEMA = f"task string, status string, {_POSITION_SCHEMA}"
_STATUS_BREAKDOWN_SCHEMA = "type_task string, status string, n_tasks bigint, pct double"
_ACTIVITY_SCHEMA = "report_date date, status string, n_updates bigint"


def latest_status(
    updates: DataFrame, output: Output, interval: str | None = None
) -> StreamingJob:
    """Maintain the latest status of each task, writing only the tasks in each micro-batch."""
    name = "latest_status"
    table = output.stored_table(name, _LATEST_SCHEMA, ["task"])
    query = for_each_increment(
        log.get_latest_updates(updates), table.upsert, output, name, interval
    )
    return StreamingJob([query], table.read)


def task_report(
    plan: Plan, updates: DataFrame, output: Output, interval: str | None = None
) -> StreamingJob:
    """Maintain the task report, quarantining updates for unknown tasks.

    If restarted with a different plan, the job adjusts the report and resumes from its checkpoint.
    """
    report = StoredReport(plan, output)
    report.initialize()
    query = for_each_increment(updates, report.apply, output, "report", interval)
    return StreamingJob([query], report.read)


def status_shares(
    plan: Plan, updates: DataFrame, output: Output, interval: str | None = None
) -> StreamingJob:
    """Maintain the task report and publish the dashboard's status shares after each micro-batch.

    Shares are recomputed on startup to recover from an interruption between the two writes. After
    that they are updated incrementally from the changed tasks, unless the report was fully
    rewritten: scanning two columns of a snapshot is faster than looking up the changed tasks again.
    """
    report = StoredReport(plan, output)
    report.initialize()
    shares_table = output.stored_table(
        "shares", _STATUS_BREAKDOWN_SCHEMA, ["type_task", "status"]
    )

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        changed_tasks_df = report.apply(batch_df, batch_label)
        if report.table.is_snapshot():
            shares_table.replace(dashboard.compute_status_share(report.read()))
        else:
            shares_table.replace(
                dashboard.update_status_share(shares_table.read(), changed_tasks_df)
            )

    shares_table.replace(dashboard.compute_status_share(report.read()))
    return StreamingJob(
        [for_each_increment(updates, merge_batch, output, "report", interval)],
        shares_table.read,
    )


def daily_activity(
    updates: DataFrame, output: Output, interval: str | None = None
) -> StreamingJob:
    """Maintain the count of distinct updates per day and status.

    Positions already counted are tracked in a Parquet table rather than in-memory state, and each
    micro-batch reads only its own ``batch_seq`` range. Duplicates are dropped before the shuffle.
    """
    name = "daily_activity"
    table = output.stored_table(name, _ACTIVITY_SCHEMA, ["report_date", "status"])

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.has(batch_label):
            return
        report_date = F.col("reported_at").cast("date").alias("report_date")
        deduped_df = materialize(
            log.updates_with_timestamp(batch_df)
            .select(*log.POSITION_COLUMNS, report_date, "status")
            .distinct()
        )
        min_seq, max_seq = deduped_df.agg(
            F.min("batch_seq"), F.max("batch_seq")
        ).first()
        counted_df = output.read_deliveries(
            "counted", _POSITION_SCHEMA, but=batch_label
        )
        counted_in_range_df = counted_df.filter(
            F.col("batch_seq").between(min_seq, max_seq)
        )
        new_updates_df = deduped_df.join(
            counted_in_range_df, list(log.POSITION_COLUMNS), "anti"
        )
        new_updates_df = output.write(f"counted/delivery={batch_label}", new_updates_df)
        combined_df = union_all(
            [table.read(), new_updates_df.withColumn("n_updates", F.lit(1))]
        )
        table.replace(
            combined_df.groupBy(*table.key).agg(F.sum("n_updates").alias("n_updates")),
            batch_label,
        )

    return StreamingJob(
        [for_each_increment(updates, merge_batch, output, name, interval)], table.read
    )


def workbook_statuses(
    file_stream: DataFrame | FolderStream, output: Output, interval: str | None = None
) -> StreamingJob:
    """Upsert the latest status of each task from status workbooks, quarantining invalid ones.

    Ties on ``batch_seq`` go to the file with the greater path. If a file is redelivered with a
    different status in the same row, the new status overwrites the old one.
    """
    name = "workbook_statuses"
    table = output.bucketed_table(name, f"{_LATEST_SCHEMA}, file_path string", ["task"])
    order_cols = ("batch_seq", "file_path", "row_seq")

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        updates_df = landing.decode_valid_workbooks(
            batch_df, STATUS_SHEET, output.for_delivery(batch_label)
        )
        latest_df = log.group_by_task(updates_df).agg(
            F.max(F.struct(*order_cols, "status")).alias("last")
        )
        latest_df = table.look_up(
            materialize(latest_df.select("task", "last.*")), keep_missing=True
        )
        stored_position = F.struct(*(f"stored.{column}" for column in order_cols))
        table.upsert(
            materialize(latest_df.filter(F.struct(*order_cols) >= stored_position)),
            batch_label,
        )

    if isinstance(file_stream, FolderStream):
        return StreamingJob(
            file_stream.for_each_increment(merge_batch, output, interval), table.read
        )
    return StreamingJob(
        [for_each_increment(file_stream, merge_batch, output, name, interval)],
        table.read,
    )
