"""Start and manage streaming jobs."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cutover.storage.outputs import Output

FIRST_INCREMENT = "increment-0"

# State never expires, so keep it on disk in RocksDB. Each checkpoint holds only its micro-batch's
# changes, and all state stores on an executor share one memory budget.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A handle to a job's started queries. Call ``read`` at any time for its current table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the job to terminate and return its table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the job. Restarting it with the same output resumes from its checkpoint."""
        for query in self.queries:
            query.stop()


def for_each_increment(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, str], object],
    output: Output,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``merge_fn`` with each micro-batch's new or changed rows and label.

    The query triggers every ``interval``; without one, it processes the available data and stops.
    After a restart, Spark retries the unfinished micro-batch with the same label, so ``merge_fn``
    must be idempotent.

    ``STATE_STORE_SETTINGS`` are defaults that the session config can override. A resumed query
    keeps its original state store provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(batch_df, f"increment-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with _apply_state_store_settings(stream_df.sparkSession):
        return writer.start(checkpointLocation=output.path(f"checkpoints/{name}"))


@contextmanager
def _apply_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store defaults. A query copies the session config on start."""
    with _query_start_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
