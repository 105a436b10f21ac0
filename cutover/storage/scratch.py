"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from cutover.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PASSES_PER_MATERIALIZATION = 3
# Parquet codec for tables with one row per task or update, which consist mostly of similar IDs.
COMPACT_CODEC = "zstd"

_scratch_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    with _scratch_folder_lock:
        if context.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and context.master.partition("[")[0] != "local":
                raise InputError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            context.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="cutover-")
            )
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint to avoid recomputation and truncate lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def as_table(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet, for compression, column pruning and predicate pushdown."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_pass(rows: DataFrame, pass_no: int) -> DataFrame:
    """Materialize the state of an iterative self-join.

    A checkpoint inherits its plan's size estimate, and each self-join squares that estimate
    until computing it takes longer than the job itself. Every few iterations the state is
    therefore written to Parquet, which resets the estimate to the actual size.
    """
    return (
        materialize(rows)
        if pass_no % PASSES_PER_MATERIALIZATION
        else as_table(rows, "pass")
    )
