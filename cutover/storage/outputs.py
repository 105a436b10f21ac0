"""A job's output directory, which holds its tables and quarantined records."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from posixpath import basename, dirname
from typing import TypeVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from cutover.errors import InputError
from cutover.session import run_concurrently
from cutover.storage import files
from cutover.storage.formats import read_options, write_options
from cutover.storage.stored_table import StoredTable

logger = logging.getLogger(__name__)

_Result = TypeVar("_Result")

REPLACED_SUFFIX = ".replaced"
# Below this row count, opening an extra file costs more than reading the rows.
MIN_BUCKET_ROWS = 1_000
_DATA_FILE_GLOB = "part-*"
# Name prefixes of the files that the job itself writes to a table directory.
_SPARK_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary", ".part-", "._SUCCESS")
_STAGING = "_staging-"
_WHOLE = "whole"
_ADDED = "added"
_COMMITTED = "_COMMITTED"


@dataclass(frozen=True)
class Output:
    """A job's output directory, with one subdirectory per table.

    Rewriting a table replaces the existing one, even if partially written, but only after the new
    write completes. The caller owns the files, so none are deleted: replaced data is archived in
    ``attic``, which defaults to the output path plus ``REPLACED_SUFFIX``. With ``strict``, input
    that would be quarantined fails the job.
    """

    spark: SparkSession
    folder: str
    strict: bool = False
    delivery: str | None = None
    attic: str | None = None

    def __truediv__(self, name: str) -> "Output":
        return replace(self, folder=self.path(name), attic=f"{self._attic()}/{name}")

    def for_delivery(self, name: str) -> "Output":
        """Return a copy that writes quarantined records to the partition for delivery ``name``."""
        return replace(self, delivery=quote(name, safe=""))

    def path(self, name: str) -> str:
        """Return the path of the table or subdirectory ``name``."""
        return f"{self.folder}/{name}"

    def publish(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Create or replace the directory ``name`` by calling ``write_fn``.

        If the write fails, the existing directory is unchanged. Files added by others are kept.
        """
        if not files.exists(self.spark, self.path(name)):
            write_fn(self.path(name))
            return
        write_fn(staged_path := f"{self._place_in_attic(name)}-unfinished")
        self._swap_in(name, staged_path)

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        **options: str | int,
    ) -> DataFrame:
        """Write a table with extra writer ``options`` and read it back with the same schema."""
        self.publish(name, partial(_save, rows, file_format, **options))
        return self._read_back(name, rows, file_format)

    def write_together(
        self,
        tables: Mapping[str, DataFrame],
        appended: Mapping[str, DataFrame] | None = None,
        file_format: str = "parquet",
    ) -> list[DataFrame]:
        """Atomically overwrite ``tables`` and append to the tables in ``appended``.

        All data is written to a staging directory, committed with a marker file, and then moved
        into place. If the job is interrupted after the commit, ``read`` finds the new tables in
        either location, and the next write completes the move.
        """
        self._finish_stopped_writes()
        with files.staging_folder(self.spark, self.path(_STAGING)) as staging_dir:
            writes = (
                partial(_save, df, file_format, f"{staging_dir}/{mode}/{name}")
                for mode, dfs_by_name in ((_WHOLE, tables), (_ADDED, appended or {}))
                for name, df in dfs_by_name.items()
            )
            run_concurrently(self.spark, *writes)
            files.create_marker(self.spark, f"{staging_dir}/{_COMMITTED}")
            self._move_into_place(staging_dir)
        return [self._read_back(name, df, file_format) for name, df in tables.items()]

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read Parquet tables as of the last committed ``write_together``."""
        return run_concurrently(
            self.spark, *(partial(self.read, name) for name in names)
        )

    def locations(self, name: str) -> list[str]:
        """Return the directories of a ``write_together`` table; empty if it was never committed."""
        markers = files.glob_paths(self.spark, self.folder, f"{_STAGING}*/{_COMMITTED}")

        def get_staged_paths(mode: str) -> list[str]:
            return [
                f"{marker.removesuffix(_COMMITTED)}{mode}/{name}" for marker in markers
            ]

        def filter_existing(paths: list[str]) -> list[str]:
            return [path for path in paths if files.exists(self.spark, path)]

        return filter_existing(get_staged_paths(_WHOLE)) or filter_existing(
            [self.path(name), *get_staged_paths(_ADDED)]
        )

    def write_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return run_concurrently(self.spark, *writes)

    def after_checks(
        self, check_fn: Callable[[], object], write_fn: Callable[[], _Result]
    ) -> _Result:
        """Run ``check_fn`` and ``write_fn``, and return the result of the write.

        The check can only fail the job in ``strict`` mode, where it runs first. Otherwise the two
        run concurrently.
        """
        if not self.strict:
            return run_concurrently(self.spark, write_fn, check_fn)[0]
        check_fn()
        return write_fn()

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from an earlier run, even if its move into place was interrupted."""
        paths = map(files.literal, self.locations(name) or [self.path(name)])
        return self.spark.read.parquet(*paths, pathGlobFilter=_DATA_FILE_GLOB)

    def read_deliveries(self, name: str, schema: str, but: str = "") -> DataFrame:
        """Read a table partitioned by delivery, excluding the delivery ``but``.

        The result is empty if nothing has been written yet.
        """
        files.create_folder(self.spark, self.path(name))
        reader = self.spark.read.schema(f"{schema}, delivery string")
        df = reader.parquet(
            files.literal(self.path(name)), pathGlobFilter=_DATA_FILE_GLOB
        )
        return df.filter(df.delivery != but).drop("delivery")

    def stored_table(self, name: str, schema: str, key: Sequence[str]) -> StoredTable:
        """Return a table in this directory that supports incremental upserts."""
        return StoredTable(self.spark, self.path(name), schema, key)

    def bucketed_table(
        self, name: str, schema: str, key: Sequence[str], found_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return a ``stored_table`` for lookups, with up to one bucket per shuffle partition."""
        return replace(
            self.stored_table(name, schema, key),
            n_buckets=int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            min_bucket_rows=MIN_BUCKET_ROWS,
            found_by=found_by,
        )

    def quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Write invalid records to ``quarantine/<name>``, and warn or fail if there are any."""
        table_name = f"quarantine/{name}" + (
            f"/delivery={self.delivery}" if self.delivery else ""
        )
        quarantined_df = self.write(table_name, rows)
        sample_row = quarantined_df.first()
        if sample_row is not None:
            message = f"input was set aside in {self.path(table_name)}, for example {sample_row.asDict()}"
            if self.strict:
                raise InputError(message)
            logger.warning(message)
        return quarantined_df

    def _swap_in(self, name: str, staged_path: str) -> None:
        path = self.path(name)
        archive_path = self._place_in_attic(name)
        if files.exists(self.spark, path):
            files.move(self.spark, path, archive_path)
        files.move(self.spark, staged_path, path)
        for entry in files.glob_paths(self.spark, archive_path, "*"):
            target = f"{path}/{basename(entry)}"
            if not basename(entry).startswith(
                _SPARK_FILE_PREFIXES
            ) and not files.exists(self.spark, target):
                files.move(self.spark, entry, target)

    def _move_into_place(self, staging_dir: str) -> None:
        for staged_path in files.glob_paths(self.spark, staging_dir, f"{_WHOLE}/*"):
            self._swap_in(basename(staged_path), staged_path)
        for file in files.glob_paths(
            self.spark, staging_dir, f"{_ADDED}/*/{_DATA_FILE_GLOB}"
        ):
            files.move(
                self.spark,
                file,
                self.path(f"{basename(dirname(file))}/{basename(file)}"),
            )

    def _finish_stopped_writes(self) -> None:
        for staging_dir in files.glob_paths(self.spark, self.folder, f"{_STAGING}*"):
            if files.exists(self.spark, f"{staging_dir}/{_COMMITTED}"):
                self._move_into_place(staging_dir)
            files.move(self.spark, staging_dir, self._place_in_attic("stopped"))

    def _read_back(self, name: str, rows: DataFrame, file_format: str) -> DataFrame:
        reader = self.spark.read.options(
            pathGlobFilter=_DATA_FILE_GLOB, **read_options(file_format)
        )
        return reader.load(files.literal(self.path(name)), file_format, rows.schema)

    def _place_in_attic(self, name: str) -> str:
        timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S")
        return f"{self._attic()}/{name}/{timestamp}-{uuid.uuid4().hex[:8]}"

    def _attic(self) -> str:
        return (
            self.attic or files.qualify_path(self.spark, self.folder) + REPLACED_SUFFIX
        )


def _save(rows: DataFrame, file_format: str, path: str, **options: str | int) -> None:
    rows.write.save(path, file_format, **write_options(file_format), **options)
