"""LSM-style index that maps each line hash to the first document containing the line."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.joins import union_all
from cutover.storage import files

_COMMIT_MARKER = "_COMMITTED"
_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-\w+$")


class SortedRun(NamedTuple):
    """Metadata for a run holding the line hashes added by batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    n_buckets: int
    path: str


@dataclass(frozen=True)
class LineIndex:
    """Parquet tables of ``(line_hash, doc_id)``, each bucketed and sorted by the hash.

    Each batch is merge-joined with the runs bucket by bucket, so only the batch is shuffled, never
    the existing index. When a level has ``fan_in`` runs, they are compacted into one run at the
    next level. This keeps the run count and write amplification logarithmic in the batch count.

    Runs are immutable and become visible only once their commit marker exists, so a job can fail
    at any point and be retried. Only one writer at a time is supported. Choose ``n_buckets`` for
    the expected final index size; runs with a different bucket count remain usable but require a
    shuffle until they are compacted.
    """

    spark: SparkSession
    folder: str
    n_buckets: int
    fan_in: int = 3

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("fan_in must be at least 2")

    def add(self, lines: DataFrame) -> None:
        """Insert each ``line_hash`` that is not yet indexed, with its smallest ``doc_id``."""
        runs = self.runs()
        new_entries = self._bucketed(
            lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
        )
        for run in runs:
            new_entries = new_entries.join(self._read(run), "line_hash", "anti")
        batch_id = runs[-1].last + 1 if runs else 0
        self._write(new_entries, batch_id, batch_id, level=0)
        self._compact()

    def owners(self, lines: DataFrame) -> DataFrame:
        """Look up ``(line_hash, doc_id)`` for the hashes in ``lines``. Requires a prior ``add``."""
        hashes = self._bucketed(lines.select("line_hash").distinct())
        return union_all(
            self._read(run).join(hashes, "line_hash", "semi") for run in self.runs()
        )

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first."""
        active_runs = []
        for run in sorted(self._committed(), key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def superseded(self) -> list[str]:
        """Return the paths of runs replaced by compaction, for a retention job to expire.

        New readers no longer need these runs.
        """
        return sorted(run.path for run in set(self._committed()) - set(self.runs()))

    def _compact(self) -> None:
        while input_runs := self._crowded_level():
            merged = union_all(map(self._read, input_runs))
            self._write(
                merged,
                input_runs[0].first,
                input_runs[-1].last,
                input_runs[0].level + 1,
            )

    def _crowded_level(self) -> Sequence[SortedRun]:
        runs = self.runs()
        runs_by_level = (
            [run for run in runs if run.level == other.level] for other in runs
        )
        return next(
            (
                level_runs
                for level_runs in runs_by_level
                if len(level_runs) >= self.fan_in
            ),
            [],
        )

    def _committed(self) -> list[SortedRun]:
        markers = files.glob_paths(
            self.spark, self.folder, f"batches-*/{_COMMIT_MARKER}"
        )
        paths = [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]
        return [
            SortedRun(*map(int, _RUN_NAME.search(path).groups()), path)
            for path in paths
        ]

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, "line_hash")

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> None:
        name = f"batches-{first_batch}-{last_batch}-level-{level}-buckets-{self.n_buckets}-{uuid.uuid4().hex}"
        path = files.qualify_path(self.spark, f"{self.folder}/{name}")
        writer = self._bucketed(df).write.bucketBy(self.n_buckets, "line_hash")
        with self._table_name() as table:
            writer.sortBy("line_hash").saveAsTable(table, "parquet", path=path)
        files.create_marker(self.spark, f"{path}/{_COMMIT_MARKER}")

    def _read(self, run: SortedRun) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (line_hash BINARY, doc_id BIGINT) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.n_buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(table).hint("merge")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark keeps bucketing metadata only in the catalog, so a run must be registered there
        briefly. The table is external, so dropping it leaves the data files intact.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
