"""Incremental file ingestion from a folder, without collecting file paths on the driver."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cutover.sources.folders import file_number, with_file_rank
from cutover.sources.listing import list_folder, with_content
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize, new_scratch_path
from cutover.streaming.running import for_each_increment

_FILE_KEY_COLUMNS = ["path", "size"]


@dataclass(frozen=True)
class FolderStream:
    """A stream of ``(batch_seq, file_path, file_bytes)``; ``batch_seq`` is the ``file_number``.

    Spark's file source keeps every path in driver memory, emits no row for an empty file and never
    re-reads a file. Instead, each poll lists the folder once on the executors and anti-joins the
    listing against a table of processed files. A file whose size has changed, for example because
    it was still being copied, is reprocessed.
    """

    spark: SparkSession
    folder: str
    pattern: str
    files_per_increment: int = 1_000

    def for_each_increment(
        self,
        merge_batch: Callable[[DataFrame, str], object],
        output: Output,
        interval: str | None,
    ) -> list[StreamingQuery]:
        """Like ``running.for_each_increment``; without an ``interval``, poll once and return."""
        if interval is None:
            self.poll(merge_batch, output)
            return []
        trigger_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        scratch_output = Output(self.spark, new_scratch_path(self.spark, "clock"))

        def poll_on_trigger(*_) -> None:
            self.poll(merge_batch, output)

        return [
            for_each_increment(
                trigger_df, poll_on_trigger, scratch_output, "ticks", interval
            )
        ]

    def poll(
        self, merge_batch: Callable[[DataFrame, str], object], output: Output
    ) -> None:
        """Pass new files to ``merge_batch`` in batches, marking them processed after it returns."""
        processed_files = output.stored_table(
            "taken_files", "path string, size bigint", _FILE_KEY_COLUMNS
        )
        new_files_df = list_folder(self.spark, self.folder, self.pattern).join(
            processed_files.read(), _FILE_KEY_COLUMNS, "anti"
        )
        new_files_df = materialize(with_file_rank(new_files_df, "place"))
        last_label = processed_files.last_label()
        batch_ids = count(
            int(last_label.removeprefix("files-")) + 1 if last_label else 0
        )
        for offset in range(0, new_files_df.count(), self.files_per_increment):
            batch_files_df = new_files_df.filter(
                F.col("place").between(offset + 1, offset + self.files_per_increment)
            )
            content_df = with_content(batch_files_df).select(
                file_number("path"), "path", "content"
            )
            batch_label = f"files-{next(batch_ids)}"
            merge_batch(
                content_df.toDF("batch_seq", "file_path", "file_bytes"), batch_label
            )
            processed_files.upsert(batch_files_df, batch_label)
