"""Shared test helpers."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from cutover.queries.statements import build_statement
from cutover.storage import files


def run_sql_statement(name: str, data_dir: Path | str) -> pa.Table:
    """Run the SQL statement ``name`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(file_glob)).create_view(table_path.stem)
        return connection.sql(build_statement(name)).to_arrow_table()


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*values))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may have rounding errors."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(value is not None, type(value).__name__, value) for value in values]

    return sorted(rows, key=sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, counting duplicates but ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _describe_columns(actual) == _describe_columns(expected)
    actual_counts = _count_distinct_rows(actual)
    expected_counts = _count_distinct_rows(expected)
    extra = sort_rows((actual_counts - expected_counts).elements())
    missing = sort_rows((expected_counts - actual_counts).elements())
    rows_match = len(extra) == len(missing) and all(
        map(_rows_approx_equal, extra, missing)
    )
    assert (
        rows_match
    ), f"{len(extra)} surplus {extra[:3]}; {len(missing)} lacking {missing[:3]}"


@contextmanager
def stopping_before_commit(label: str) -> Iterator[None]:
    """Fail the enclosed job after it writes the batch ``label`` but before it commits it."""
    create_marker = files.create_marker

    def create_marker_or_fail(spark, path: str) -> None:
        if f"-{label}/" in path:
            raise RuntimeError("stopped by the test")
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(files, "create_marker", create_marker_or_fail)
        yield


@contextmanager
def stopping_at_step(number: int) -> Iterator[list[str]]:
    """Interrupt the enclosed job if it attempts more than ``number`` marker creations or moves.

    Yield a list that records the path of the failed operation.
    """
    step_counter, failed_paths = count(), []

    def inject_failure(operation: Callable) -> Callable:
        def run_or_fail(spark, path: str, *args: str) -> None:
            if next(step_counter) >= number:
                failed_paths.append(path)
                raise InterruptedError
            operation(spark, path, *args)

        return run_or_fail

    with pytest.MonkeyPatch.context() as patch, suppress(InterruptedError):
        for name in ("create_marker", "move"):
            patch.setattr(files, name, inject_failure(getattr(files, name)))
        yield failed_paths


def _count_distinct_rows(table: pa.Table) -> Counter:
    columns = [
        (
            map(repr, column.to_pylist())
            if pa.types.is_nested(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns))


def _describe_columns(table: pa.Table) -> list[str]:
    return [
        f"{field.name} {field.type}".replace(" not null", "") for field in table.schema
    ]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b))
        for a, b in zip(left, right)
    )
