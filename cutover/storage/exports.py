"""Export graphs and reports as files for downstream tools."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from cutover.plans.graph import Graph
from cutover.plans.progress import flatten_report
from cutover.session import run_concurrently
from cutover.storage.outputs import Output
from cutover.storage.scratch import COMPACT_CODEC

REPORT_FORMATS = ("parquet", "json", "csv")
# Gzip is not splittable, so each file is read by a single task. Cap the rows per file.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}


def write_graph(output: Output, graph: Graph, file_format: str = "parquet") -> Graph:
    """Write the ``vertices`` and ``edges`` tables in one commit and return the graph read back."""
    return Graph(*output.write_together(graph.tables, file_format=file_format))


def write_graphs_by_root(output: Output, graphs: Graph) -> Graph:
    """Like ``write_graph``, but cluster rows by ``root`` so that filters on it can skip data.

    Rebalancing, unlike repartitioning, lets a skewed root be split across multiple files.
    """

    def cluster_by_root(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "root").sortWithinPartitions("root")

    return write_graph(
        output, Graph(cluster_by_root(graphs.vertices), cluster_by_root(graphs.edges))
    )


def read_graph(output: Output, root: str | None = None) -> Graph:
    """Read a graph from a Parquet output folder, optionally filtered to a single ``root``.

    Even after an interrupted write, this returns either the complete old graph or the complete
    new one.
    """
    tables = output.read_together("vertices", "edges")
    return Graph(*(df if root is None else df.filter(df.root == root) for df in tables))


def write_report(
    output: Output,
    report_df: DataFrame,
    formats: Sequence[str] = REPORT_FORMATS,
    compressed: bool = False,
) -> dict[str, DataFrame]:
    """Write the task report to one folder per format and return each output read back.

    ``depends_on`` remains an array in formats that support arrays. The report is computed once:
    Parquet is always written, and the other formats are converted from it.
    If ``compressed``, text formats use gzip and Parquet uses Zstandard.
    """
    parquet_options = {"compression": COMPACT_CODEC} if compressed else {}
    text_options = _GZIP_OPTIONS if compressed else {}
    written = {"parquet": output.write("parquet", report_df, **parquet_options)}

    def convert(file_format: str) -> DataFrame:
        df = (
            flatten_report(written["parquet"])
            if file_format == "csv"
            else written["parquet"]
        )
        return output.write(file_format, df, file_format, **text_options)

    other_formats = [
        file_format for file_format in formats if file_format not in written
    ]
    converted = run_concurrently(
        output.spark, *(partial(convert, fmt) for fmt in other_formats)
    )
    return written | dict(zip(other_formats, converted))
