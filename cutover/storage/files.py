"""Path operations using the Hadoop file system that Spark resolves for each path."""

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_LOOKUPS = 32


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def sizes(spark: SparkSession, paths: Sequence[str]) -> list[int | None]:
    """Return the ``size`` of each path, or None for paths that do not exist.

    Lookups run concurrently because each takes several round trips.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_LOOKUPS) as pool:
        return list(
            pool.map(
                lambda path: size(spark, path) if exists(spark, path) else None, paths
            )
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape the glob characters in ``path`` for readers that accept glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, f"{literal(folder)}/{pattern}")
    if not (statuses := file_system.globStatus(hadoop_path)):
        return []
    # Concatenate the paths in the JVM, since fetching them individually takes two Py4J calls each.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def entries(spark: SparkSession, folder: str) -> list[tuple[str, int | None]]:
    """List the name and size of each direct child of a folder. The size of a subfolder is None."""
    file_system, hadoop_path = _resolve(spark, folder)
    return [
        (status.getPath().getName(), status.getLen() if status.isFile() else None)
        for status in file_system.listStatus(hadoop_path)
    ]


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not exist yet."""
    file_system, source = _resolve(spark, path)
    _, destination = _resolve(spark, new_path)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(source, destination):
        raise OSError(f"could not move {path} to {new_path}")


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new staging folder that is deleted on success and left in place on failure."""
    path = f"{prefix}{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    yield path
    file_system.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
