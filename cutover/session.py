"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Recommended SQL settings, in groups that must be applied together. They do not affect results.
TUNING_GROUPS = (
    # Spark's size estimates ignore compression and exploded arrays, and can be 50x too low.
    # Broadcast only tiny tables up front and let AQE decide the rest from runtime statistics.
    {
        "spark.sql.autoBroadcastJoinThreshold": "1m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "4m",
    },
    {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    },
    # Prefer a shuffled hash join over a sort-merge join when partitions are small at runtime.
    {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"},
    # Each shuffled owner row fans out into many task rows, so even small partitions justify a core.
    {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k"},
    # Rows sent to Python workers hold entire files or texts, so cap Arrow batches by byte size.
    {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"},
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` extends or overrides them."""
    builder = SparkSession.builder.appName("cutover")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return apply_tuning((builder.master(master) if master else builder).getOrCreate())


def apply_tuning(spark: SparkSession) -> SparkSession:
    """Apply each group in ``TUNING_GROUPS`` unless the session already sets any of its keys."""
    for group in TUNING_GROUPS:
        if all(spark.conf.get(key, None) is None for key in group):
            for key, value in group.items():
                spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This keeps one job's stragglers from leaving the cluster idle. All actions finish
    before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
