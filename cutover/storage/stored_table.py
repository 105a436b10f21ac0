"""A merge-on-read Parquet table, updated by appending directories of changed rows."""

import math
import operator
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cutover.functions.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    splittable_join,
    estimate_size_bytes,
    union_all,
)
from cutover.session import run_concurrently
from cutover.storage import files
from cutover.storage.buckets import (
    materialize_bucketed,
    compute_bucket_count,
    supports_bucketing,
    read_bucketed,
    write_bucketed,
)
from cutover.storage.scratch import materialize

# Up to this many keys are also pushed down to the Parquet reader, which skips most of a bucket.
MAX_PUSHDOWN_KEYS = 200
# At or above this fraction of the table's rows, use a bucketed join instead of broadcasting keys.
JOIN_FRACTION_THRESHOLD = 0.02

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMMIT_MARKER = "_COMMITTED"
_JOINT_COMMITS_DIR = "_joint_commits"
_BUCKET_COLUMN = "_bucket"
_BUCKETED_FLAG = "j"
_COMMIT_NUMBER_PATTERN = rf"/(\d+)-{_CHANGES}[^/]*+(?:/{_BUCKET_COLUMN}=\d+)?/[^/]++$"


class _Commit(NamedTuple):
    """Metadata for a commit, which supersedes earlier commits numbered ``since`` or higher.

    If ``joint`` is set, the commit is visible only once that transaction's marker exists.
    """

    number: int
    since: int
    n_buckets: int
    n_rows: int
    is_joinable: bool
    joint: str
    label: str
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A table stored as a snapshot plus subsequent deltas, each in its own numbered directory.

    A directory is committed once it contains a marker file and is immutable from then on. An
    interrupted job therefore leaves the previous version readable, and a small delivery writes
    only the rows it changes. Beyond ``max_changes`` directories, the latest are compacted into
    one; the snapshot is rewritten only when the deltas approach its size. Concurrent readers are
    supported, but only one writer at a time.

    Each directory is split into ``n_buckets`` buckets, or fewer to give each ``min_bucket_rows``,
    so that ``look_up`` can prune most of the data. Rows are bucketed and sorted by ``found_by``,
    which is the key or a subset of it. Large directories get more buckets so that each fits in a
    task's memory. Spark is aware of the bucketing, so a join on ``found_by`` shuffles only the
    other side.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    max_changes: int = 16
    n_buckets: int = 1
    min_bucket_rows: int = 1
    found_by: Sequence[str] = ()
    joint: str = ""

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return self.last_label() is not None

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, or None if there is none."""
        return next(
            (commit.label for commit in self._attempts() if self._counts(commit)), None
        )

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(
            commit.label == label and self._counts(commit)
            for commit in self._attempts()
        )

    def is_snapshot(self) -> bool:
        """Return whether the table is a single snapshot with no deltas."""
        return len(self._live_commits()) == 1

    def n_versions(self) -> int:
        """Estimate a bucketed table's row count, including stale versions, without opening files."""
        return sum(commit.n_rows for commit in self._live_commits())

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._current(self._live_commits())

    def is_many(self, n_rows: int) -> bool:
        """Return whether ``n_rows`` is large enough to favor a full join over a pruned lookup."""
        return (
            n_rows > MAX_PUSHDOWN_KEYS
            and n_rows >= JOIN_FRACTION_THRESHOLD * self.n_versions()
        )

    def alongside(self, df: DataFrame, n_rows: int) -> DataFrame:
        """Materialize ``df``, bucketed like the table if its estimated ``n_rows`` is large."""
        live_commits = self._live_commits()
        if (
            not live_commits
            or live_commits[0].n_buckets == 1
            or not self.is_many(n_rows)
        ):
            return materialize(df)
        return materialize_bucketed(
            df, "delivery", self._found_by(), live_commits[0].n_buckets
        )

    def look_up(self, df: DataFrame, keep_missing: bool = False) -> DataFrame:
        """Join ``df`` to the matching current rows, returned in the struct column ``stored``.

        Null keys never match. With ``keep_missing``, intended for tables looked up by their full
        key, unmatched rows are kept with a null ``stored``. Only the relevant buckets are read,
        and for a small ``df`` only the matches are shuffled. ``df`` must be cheap to recompute.
        """
        join_keys = self._found_by()
        live_commits = self._live_commits()
        schema = StructType.fromDDL(self.schema)
        df = df.withColumns(
            {name: F.col(name).cast(schema[name].dataType) for name in join_keys}
        )
        bucket_counts = sorted({commit.n_buckets for commit in live_commits})
        n_rows, n_bytes, *buckets = df.agg(
            F.count("*"),
            estimate_size_bytes(df),
            *(F.collect_set(self._bucket(n)) for n in bucket_counts),
        ).first()
        if (
            live_commits
            and live_commits[0].is_joinable
            and not self.found_by
            and self.is_many(n_rows)
        ):
            joined_df = self._joined(df, live_commits)
            return (
                joined_df if keep_missing else joined_df.filter(F.isnotnull("stored"))
            )
        layers = self._layers(live_commits, dict(zip(bucket_counts, buckets)))
        versions_df = union_all(layers).select(
            *join_keys, F.struct(*schema.names).alias("stored"), "_layer"
        )
        can_broadcast = n_bytes <= MAX_BROADCAST_BYTES
        if can_broadcast and n_rows <= MAX_PUSHDOWN_KEYS:
            key_values = [
                value for (value,) in df.select(join_keys[-1]).dropna().collect()
            ]
            versions_df = versions_df.filter(F.col(join_keys[-1]).isin(key_values))
        joined_df = splittable_join(
            versions_df, F.broadcast(df) if can_broadcast else df, join_keys
        )
        if keep_missing or len(layers) > 1:
            joined_df = union_all([joined_df, df]) if keep_missing else joined_df
            key_cols = [
                name if name in join_keys else f"stored.{name}" for name in self.key
            ]
            if not self.found_by:
                # Match the table's bucketing so that writing these rows back avoids another shuffle.
                joined_df = joined_df.repartition(
                    self._n_buckets_for(n_rows), *join_keys
                )
            # Put a hash first so that the window's sort compares numbers.
            latest_layer = F.max("_layer").over(
                Window.partitionBy(F.xxhash64(*key_cols), *key_cols)
            )
            joined_df = joined_df.withColumn("_newest", latest_layer).filter(
                "_layer <=> _newest"
            )
        return joined_df.select(*df.columns, "stored")

    def replace(
        self,
        df: DataFrame,
        label: str = "",
        n_rows: int | None = None,
        is_placed: bool = False,
    ) -> None:
        """Overwrite the table with ``df``. See ``upsert`` for ``n_rows``.

        Set ``is_placed`` to skip the shuffle when ``df`` comes directly from a bucketed join with
        this table.
        """
        self._commit(df, label, since=0, n_rows=n_rows, is_placed=is_placed)

    def upsert(self, df: DataFrame, label: str = "", n_rows: int | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with the same key. Null keys match each other.

        ``df`` is counted first to size the buckets, unless ``n_rows`` provides an estimate.
        """
        if commits_to_compact := self._due_for_folding():
            new_layer_df = self._fitted(df).withColumn(
                "_layer", F.lit(commits_to_compact[-1].number + 1)
            )
            self._commit(
                self._overlay([*self._layers(commits_to_compact), new_layer_df]),
                label,
                commits_to_compact[0].since,
            )
        else:
            self._commit(df, label, n_rows=n_rows)

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention job to expire."""
        # List these first so that a write committed in the meantime is not reported as superseded.
        committed = set(filter(self._counts, self._attempts()))
        return [
            commit.path for commit in sorted(committed.difference(self._live_commits()))
        ]

    def _due_for_folding(self) -> list[_Commit]:
        """Return the latest commits to compact, stopping at one over twice their combined size."""
        live_commits = self._live_commits()
        if len(live_commits) <= self.max_changes:
            return []
        sizes = [files.size(self.spark, commit.path) for commit in live_commits]
        start = max(len(live_commits) - 2, 0)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return live_commits[start:]

    def _current(self, commits: Sequence[_Commit]) -> DataFrame:
        """Merge ``commits`` into the current rows.

        For large deltas, only their keys are shuffled, for an anti join with the older buckets.
        """
        if len(commits) == 1:
            return self._whole(commits[0])
        n_changes = sum(commit.n_rows for commit in commits[1:])
        if not self.is_many(n_changes) or not commits[0].is_joinable or self.found_by:
            return self._overlay(self._layers(commits))
        key_cols, newer_keys_df = list(self.key), None
        has_null_key = reduce(operator.or_, map(F.isnull, key_cols))
        parts = [
            self._overlay([df.filter(has_null_key) for df in self._layers(commits)])
        ]
        for commit in reversed(commits):
            df = self._whole(commit).filter(~has_null_key)
            parts.append(
                df
                if newer_keys_df is None
                else df.join(newer_keys_df, key_cols, "anti")
            )
            newer_keys_df = (
                df.select(key_cols)
                if newer_keys_df is None
                else newer_keys_df.union(df.select(key_cols))
            )
        return union_all(parts).select(parts[0].columns)

    def _joined(self, df: DataFrame, commits: Sequence[_Commit]) -> DataFrame:
        """Left join ``df`` to the latest version of each key, as the struct column ``stored``."""
        result_df = df.withColumn(
            "stored", F.lit(None).cast(StructType.fromDDL(self.schema))
        )
        key_aliases = {name: f"_key_{i}" for i, name in enumerate(self.key)}
        key_cols = [F.col(name).alias(alias) for name, alias in key_aliases.items()]
        join_conditions = [
            F.col(name) == F.col(alias) for name, alias in key_aliases.items()
        ]
        for commit in reversed(commits):
            commit_df = self._whole(commit).select(
                *key_cols, F.struct("*").alias("_older")
            )
            joined_df = result_df.join(
                commit_df, [*join_conditions, F.isnull("stored")], "left"
            )
            result_df = joined_df.select(
                *df.columns, F.coalesce("stored", "_older").alias("stored")
            )
        return result_df

    def _whole(self, commit: _Commit) -> DataFrame:
        if not commit.is_joinable or not supports_bucketing(commit.path):
            return self._load(commit.path)
        bucket_cols = self._found_by()
        return read_bucketed(
            self.spark, commit.path, self.schema, bucket_cols, commit.n_buckets
        )

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Keep each key's rows from its latest layer. Small deltas are broadcast to avoid a shuffle."""
        if len(layers) == 1:
            return layers[0].drop("_layer")
        keyed_layers = [df.withColumn("_key", F.struct(*self.key)) for df in layers]
        latest_layer_df = (
            union_all(keyed_layers[1:])
            .groupBy("_key")
            .agg(F.max("_layer").alias("_newest"))
        )
        return (
            splittable_join(
                union_all(keyed_layers),
                broadcast_if_small(latest_layer_df),
                ["_key"],
                "left",
            )
            .filter(F.col("_layer") == F.coalesce("_newest", F.lit(0)))
            .drop("_key", "_layer", "_newest")
        )

    def _layers(
        self,
        commits: Sequence[_Commit],
        buckets: Mapping[int, Sequence[int]] | None = None,
    ) -> list[DataFrame]:
        """Read ``commits`` with a ``_layer`` column: 0 for the first, the commit number otherwise.

        All commits after the first share one scan, so many small directories do not grow the query
        plan. ``buckets`` maps each possible bucket count to the bucket IDs to read.
        """

        def get_paths(commit: _Commit) -> list[str]:
            return (
                self._folders(commit, buckets[commit.n_buckets])
                if buckets
                else [commit.path]
            )

        def scan(selected_commits: Sequence[_Commit], layer: Column) -> DataFrame:
            paths = (path for commit in selected_commits for path in get_paths(commit))
            return self._load(*paths).withColumn("_layer", layer)

        commit_number = F.regexp_extract(
            "_metadata.file_path", _COMMIT_NUMBER_PATTERN, 1
        ).cast("int")
        base_df = scan(commits[:1], F.lit(0))
        return [base_df, scan(commits[1:], commit_number)] if commits[1:] else [base_df]

    def _load(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*map(files.literal, paths), recursiveFileLookup=True)

    def _folders(self, commit: _Commit, buckets: Sequence[int]) -> list[str]:
        """Return the directories that hold the given buckets of a commit."""
        if len(buckets) == commit.n_buckets:
            return [commit.path]
        bucket_ids = ",".join(map(str, buckets))
        return files.glob_paths(
            self.spark, commit.path, f"{_BUCKET_COLUMN}={{{bucket_ids}}}"
        )

    def _found_by(self) -> list[str]:
        return list(self.found_by or self.key)

    def _n_buckets_for(self, n_rows: int) -> int:
        default_n_buckets = min(
            self.n_buckets, math.ceil(n_rows / self.min_bucket_rows) or 1
        )
        return compute_bucket_count(n_rows, default_n_buckets)

    def _bucket(self, n_buckets: int) -> Column:
        """Compute the bucket ID as Spark's hash partitioning does, so a typical bucket is one file."""
        return F.pmod(F.hash(*self._found_by()), F.lit(n_buckets))

    def _fitted(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with null."""
        return df.to(StructType.fromDDL(self.schema))

    def _commit(
        self,
        df: DataFrame,
        label: str,
        since: int | None = None,
        n_rows: int | None = None,
        is_placed: bool = False,
    ) -> None:
        """Write ``df`` to a new numbered directory and mark it as committed.

        Bucketing by a partial key can be skewed, so rebalancing lets many tasks write a hot bucket.
        """
        commit_number = next((attempt.number for attempt in self._attempts()), 0) + 1
        df = self._fitted(df)
        bucket_cols = self._found_by()
        n_buckets = self.n_buckets
        if n_buckets > 1:
            n_rows = df.count() if n_rows is None else n_rows
            n_buckets = self._n_buckets_for(n_rows)
        commit_type = _SNAPSHOT if since == 0 else _CHANGES
        bucketed_flag = (
            _BUCKETED_FLAG if n_buckets > 1 and supports_bucketing(self.folder) else ""
        )
        metadata = f"{commit_type}.{n_buckets}.{since or ''}.{self.joint}.{n_rows or ''}.{bucketed_flag}"
        path = f"{self.folder}/{commit_number:08d}-{metadata.rstrip('.')}-{quote(label, safe='')}"
        if n_buckets == 1:
            df.write.parquet(path)
        else:
            if not is_placed or n_buckets != self._live_commits()[0].n_buckets:
                repartition_fn = (
                    partial(df.hint, "rebalance") if self.found_by else df.repartition
                )
                df = repartition_fn(n_buckets, *bucket_cols)
            bucketed_df = df.withColumn(_BUCKET_COLUMN, self._bucket(n_buckets))
            if bucketed_flag:
                write_bucketed(
                    bucketed_df, path, bucket_cols, n_buckets, folders=[_BUCKET_COLUMN]
                )
            else:
                bucketed_df.sortWithinPartitions(
                    _BUCKET_COLUMN, *bucket_cols
                ).write.parquet(path, partitionBy=_BUCKET_COLUMN)
        files.create_marker(self.spark, f"{path}/{_COMMIT_MARKER}")

    def _joint_markers(self) -> str:
        return f"{self.folder.rpartition('/')[0]}/{_JOINT_COMMITS_DIR}"

    def _attempts(self) -> Iterator[_Commit]:
        """Return all attempted writes, latest first. Only the table's root directory is listed."""
        return map(
            _parse, reversed(files.glob_paths(self.spark, self.folder, "[0-9]*-*-*"))
        )

    def _counts(self, commit: _Commit) -> bool:
        """Return whether a write has its commit marker and, if required, its transaction marker."""
        transaction_markers = (
            [f"{self._joint_markers()}/{commit.joint}"] if commit.joint else []
        )
        return all(
            files.exists(self.spark, path)
            for path in (f"{commit.path}/{_COMMIT_MARKER}", *transaction_markers)
        )

    def _live_commits(self) -> list[_Commit]:
        """Return the live commits, oldest first, without accessing superseded directories."""
        live_commits, since = [], math.inf
        for commit in self._attempts():
            if commit.number < since and self._counts(commit):
                live_commits = [commit, *live_commits]
                since = commit.since
            if since == 0:
                break
        return live_commits


def commit_atomically(
    write_fn: Callable[[StoredTable, DataFrame, str], None],
    label: str,
    *table_dfs: tuple[StoredTable, DataFrame],
) -> None:
    """Atomically apply ``StoredTable.replace`` or ``.upsert`` to several tables in one directory."""
    first_table = table_dfs[0][0]
    transaction_id = uuid.uuid4().hex
    writes = [
        partial(write_fn, replace(table, joint=transaction_id), df, label)
        for table, df in table_dfs
    ]
    run_concurrently(first_table.spark, *writes)
    files.create_marker(
        first_table.spark, f"{first_table._joint_markers()}/{transaction_id}"
    )


def _parse(path: str) -> _Commit:
    commit_number, metadata, label = path.rpartition("/")[2].split("-", 2)
    commit_type, n_buckets, since, transaction_id, n_rows, bucketed_flag, *_ = (
        f"{metadata}.....".split(".")
    )
    since = 0 if commit_type == _SNAPSHOT else int(since or commit_number)
    counts = int(n_buckets or 1), int(n_rows or 0)
    return _Commit(
        int(commit_number),
        since,
        *counts,
        bucketed_flag == _BUCKETED_FLAG,
        transaction_id,
        unquote(label),
        path,
    )
