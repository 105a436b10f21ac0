"""Distributed file listing and reading, with listings as ``(path, size)`` DataFrames.

Executors access files through Arrow, using the credentials of their own environment. If Arrow does
not support a file system, or ``SCHEMES_SETTING`` excludes it, the driver lists it through Hadoop
and Spark's ``binaryFile`` reader loads the contents.
"""

import fnmatch
import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.functions.constants import create_literal_df
from cutover.functions.joins import union_all
from cutover.functions.workers import register_pickle_by_value
from cutover.sources.tables import require_path
from cutover.storage import files
from cutover.storage.scratch import materialize

register_pickle_by_value(__name__)

SCHEMES_SETTING = "spark.cutover.arrowSchemes"
ARROW_SCHEMES = "file,hdfs,s3,s3a,s3n,gs"
# A Spark task reads about this many bytes or this many files, whichever is reached first.
BYTES_PER_TASK = 32 * 2**20
FILES_PER_TASK = 1_000

_LISTING_SCHEMA = "path string, size bigint"
_BATCH_BYTES = 8 * 2**20
# Names that Spark's built-in readers skip: marker files, checksums and in-progress uploads.
_HIDDEN_FILE_PATTERN = re.compile(r"\.|_[^=]*$|.*\._COPYING_$")


def list_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list files under ``folder`` whose names match a glob, including empty files.

    Folders at the same depth are listed in parallel, each by a single Spark task.
    """
    require_path(spark, folder, "folder")
    root = _normalize_path(spark, folder)
    wanted = re.compile(_glob_to_regex(pattern))
    if not is_arrow_accessible(spark, root):
        return _list_with_hadoop(spark, root, wanted)
    files_by_depth = []
    folders = create_literal_df(spark, [(root,)], path="string")
    while True:
        entries = materialize(
            folders.mapInArrow(
                partial(_list_with_arrow, wanted=wanted), _LISTING_SCHEMA
            )
        )
        files_by_depth.append(entries.filter(F.isnotnull("size")))
        folders = entries.filter(F.isnull("size"))
        if not (n_folders := folders.count()):
            return union_all(files_by_depth)
        folders = folders.repartition(_choose_task_count(spark, n_folders))


def list_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the given files with their original path (``as_given``) and 1-based index (``place``).

    The size of a missing file is null.
    """
    locations = [_normalize_path(spark, path) for path in paths]
    columns = {"place": range(1, len(paths) + 1), "as_given": paths, "path": locations}
    schema = "place bigint, as_given string, path string"
    if set(map(_get_scheme, locations)) <= _get_arrow_schemes(spark):
        paths_df = spark.createDataFrame(pa.table(columns), schema)
        paths_df = paths_df.repartition(_choose_task_count(spark, len(paths)))
        return materialize(
            paths_df.mapInArrow(_add_file_sizes, f"{schema}, size bigint")
        )
    sizes = pa.array(files.sizes(spark, locations), pa.int64())
    return spark.createDataFrame(
        pa.table({**columns, "size": sizes}), f"{schema}, size bigint"
    )


def with_content(listing: DataFrame) -> DataFrame:
    """Add a ``content`` column with each listed file's bytes, or null if the file is missing.

    Only the listing is shuffled, into roughly equal partitions. A file that exists but cannot be
    read fails its task, so that Spark retries and an outage is not mistaken for corruption.
    """
    spark = listing.sparkSession
    listing = materialize(listing)
    has_arrow_scheme = F.substring_index("path", ":", 1).isin(
        *_get_arrow_schemes(spark)
    )
    n_files, n_bytes, n_non_arrow = listing.agg(
        F.count("*"), F.zeroifnull(F.sum("size")), F.count_if(~has_arrow_scheme)
    ).first()
    if n_non_arrow:
        return _read_with_hadoop(listing)
    repartitioned_df = materialize(
        listing.repartition(_choose_task_count(spark, n_files, n_bytes))
    )
    return repartitioned_df.mapInArrow(
        _read, f"{listing.schema.toDDL()}, content binary"
    )


def is_arrow_accessible(spark: SparkSession, path: str) -> bool:
    """Return whether executors may open ``path`` directly, using ``make_arrow_resolver``."""
    return _get_scheme(_normalize_path(spark, path)) in _get_arrow_schemes(spark)


def make_arrow_resolver() -> Callable[[str], tuple[FileSystem, str]]:
    """Return a resolver from Spark paths to Arrow ``(file system, path)`` that caches connections."""
    get_file_system = cache(FileSystem.from_uri)

    def resolve(path: str) -> tuple[FileSystem, str]:
        scheme, authority, relative_path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?/*(.*)", path
        ).groups("")
        base_uri = (
            f"{re.sub('^s3[an]$', 's3', scheme)}://{quote(authority, safe=':@')}/"
        )
        file_system, root = get_file_system(base_uri)
        return file_system, f"{root.rstrip('/')}/{relative_path}"

    return resolve


def _normalize_path(spark: SparkSession, path: str) -> str:
    """Qualify and normalize ``path``; Spark formats local paths as either file:/a or file:///a."""
    return re.sub(r"^([^/]*)///", r"\1/", files.qualify_path(spark, path))


def _get_scheme(location: str) -> str:
    return location.partition(":")[0]


def _get_arrow_schemes(spark: SparkSession) -> set[str]:
    return set(spark.conf.get(SCHEMES_SETTING, ARROW_SCHEMES).split(","))


def _choose_task_count(spark: SparkSession, n_files: int, n_bytes: int = 0) -> int:
    min_tasks = math.ceil(max(n_files / FILES_PER_TASK, n_bytes / BYTES_PER_TASK))
    return min(max(min_tasks, spark.sparkContext.defaultParallelism), n_files or 1)


def _glob_to_regex(pattern: str) -> str:
    if not (brace_match := re.search(r"\{([^{}]*)\}", pattern)):
        return fnmatch.translate(pattern)
    prefix = pattern[: brace_match.start()]
    suffix = pattern[brace_match.end() :]
    return "|".join(
        _glob_to_regex(prefix + option + suffix) for option in brace_match[1].split(",")
    )


def _filter_visible_entries(
    folder: str, entries: Iterable[tuple], wanted: re.Pattern
) -> list[dict]:
    """Return rows for the non-hidden subfolders and matching files; a folder's size is ``None``."""
    return [
        {"path": f"{folder.rstrip('/')}/{name}", "size": size}
        for name, size in entries
        if not _HIDDEN_FILE_PATTERN.match(name) and (size is None or wanted.match(name))
    ]


def _to_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema({"path": pa.string(), "size": pa.int64()})
    )


def _list_with_hadoop(spark: SparkSession, root: str, wanted: re.Pattern) -> DataFrame:
    all_entries, folders = [], [root]
    while folders:
        folder = folders.pop()
        entries = _filter_visible_entries(folder, files.entries(spark, folder), wanted)
        folders += [entry["path"] for entry in entries if entry["size"] is None]
        all_entries += entries
    return spark.createDataFrame(_to_arrow_table(all_entries)).filter(
        F.isnotnull("size")
    )


def _read_with_hadoop(listing: DataFrame) -> DataFrame:
    """Read contents with ``binaryFile``, filling in zero-byte files, for which it returns no row."""
    non_empty_files = (
        listing.filter(F.col("size") > 0).select("path").distinct().collect()
    )
    content_df = listing.sparkSession.read.load(
        [files.literal(row.path) for row in non_empty_files], "binaryFile"
    )
    content = (
        F.when(F.col("size") == 0, F.lit(b""))
        .otherwise(F.col("content"))
        .alias("content")
    )
    joined_df = listing.join(content_df.select("path", "content"), "path", "left")
    return joined_df.select(*listing.columns, content)


def _list_with_arrow(
    batches: Iterable[pa.RecordBatch], wanted: re.Pattern
) -> Iterator[pa.RecordBatch]:
    resolve = make_arrow_resolver()
    entry_types = (FileType.File, FileType.Directory)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = resolve(folder)
        file_infos = file_system.get_file_info(
            FileSelector(fs_path, allow_not_found=True)
        )
        entries = (
            (entry.base_name, entry.size)
            for entry in file_infos
            if entry.type in entry_types
        )
        yield from _to_arrow_table(
            _filter_visible_entries(folder, entries, wanted)
        ).to_batches(10 * FILES_PER_TASK)


def _add_file_sizes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolve = make_arrow_resolver()
    for batch in batches:
        resolved_paths = map(resolve, batch["path"].to_pylist())
        sizes = [
            file_system.get_file_info(fs_path).size
            for file_system, fs_path in resolved_paths
        ]
        yield batch.append_column("size", pa.array(sizes, pa.int64()))


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_content(path: str, size: int | None) -> bytes | None:
        if not size:
            return None if size is None else b""
        file_system, fs_path = resolve(path)
        try:
            with file_system.open_input_file(fs_path) as file:
                return file.read()
        except FileNotFoundError:
            return None

    resolve = make_arrow_resolver()
    for batch in batches:
        contents, n_bytes = [], 0
        for end, entry in enumerate(
            batch.select(["path", "size"]).to_pylist(), start=1
        ):
            contents.append(read_content(**entry))
            n_bytes += len(contents[-1] or b"")
            if n_bytes >= _BATCH_BYTES or end == len(batch):
                batch_slice = batch[end - len(contents) : end]
                yield batch_slice.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0
