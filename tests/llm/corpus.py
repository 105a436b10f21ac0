"""Synthetic documents and brute-force reference implementations shared across tests."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cutover.llm.statements import load_sql

SYLLABLES = "th er on an re he in ed nd ha at en es or nt ea ti st ou ing".split()
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row row_key node id key line lines path epoch n_tokens n_lines kept score view toxic secrets "
    "partition start position record dim label domain document _digest a.b"
).split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate ``n_words`` synthetic words from random syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame, adding any ``CONFLICTING_COLUMNS`` not in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in arrow_schema.names
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Call ``create_df`` with the documents schema; omitted trailing columns are null."""
    return create_df(
        spark, "doc_id bigint, text string, lang string, source string", rows
    )


def brute_force_clusters(rows: Sequence[tuple], is_link: Callable) -> list[tuple]:
    """Return ``(id, n_links, class_id)`` for each ``(id, content)`` row by comparing all pairs."""
    neighbors = [set() for _ in rows]
    for a, b in combinations(range(len(rows)), 2):
        if is_link(rows[a][1], rows[b][1]):
            neighbors[a].add(b)
            neighbors[b].add(a)
    results = []
    for start, (row_id, _) in enumerate(rows):
        visited = frontier = {start}
        while (
            frontier := set().union(*(neighbors[node] for node in frontier)) - visited
        ):
            visited = visited | frontier
        component_ids = {rows[node][0] for node in visited} - {None}
        results.append(
            (row_id, len(neighbors[start]), min(component_ids, default=None))
        )
    return results


def run_sql_statement(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(load_sql(name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
