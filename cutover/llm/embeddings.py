"""Exact near-duplicate vector detection using a blocked self-join on int8-quantised vectors.

A unit vector ``x`` is stored as a scale times int8 codes, along with the norm ``e`` of its
quantisation error. By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is
within ``ex + ey + ex * ey`` of their cosine similarity. The codes are written once, in blocks, and
each task compares its own (host) block with other (visitor) blocks streamed from storage. Full
vectors are shuffled only to the tiles (block pairs) where they have a candidate match, to verify
the pairs for which the error bound is inconclusive.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import broadcast_if_small, splittable_join
from cutover.functions.workers import register_pickle_by_value
from cutover.llm.expressions import fingerprint, row_key
from cutover.llm.links import (
    LINK_STATS_SCHEMA,
    LinkAccumulator,
    collapse_exact_duplicates,
    assign_duplicate_clusters,
)
from cutover.sources.listing import make_arrow_resolver, is_arrow_accessible
from cutover.storage import files
from cutover.storage.scratch import as_table, new_scratch_path

register_pickle_by_value(__name__)

# Upper limits on the average block size, in vectors and in total components.
BLOCK_ROWS = 8_192
BLOCK_VALUES = 4 * 2**20
# For small inputs, blocks shrink so that every task gets a tile, down to this minimum size.
MIN_BLOCK_ROWS = 256

_ROWS_PER_BATCH = 128
_MAX_CODE = 127
# Tolerance for floating-point rounding errors in the bounds, the largest of which is 6e-8.
_EPSILON = 1e-6
_CELL_KEY = ("dim", "layout", "cell")
_TILE_KEY = (*_CELL_KEY, "host_block", "visitor_block")
_CANDIDATE_SCHEMA = (
    f"node binary, {', '.join(f'{name} bigint' for name in _TILE_KEY)}, is_host boolean"
)


class Quantised(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with the L2 error of each in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalise each row of a matrix to unit length and quantise it to int8."""
        vectors = _rescale_rows(vectors)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors)


class Cells(NamedTuple):
    """Random-hyperplane LSH with ``n_layouts`` hash tables of ``2**n_bits`` buckets (cells) each.

    Two vectors are compared if they share a bucket in any table. The default is a single bucket.
    """

    n_bits: int = 0
    n_layouts: int = 1

    @classmethod
    def for_recall(cls, n_vectors: int, threshold: float, recall: float) -> "Cells":
        """Choose block-sized buckets and enough tables to reach ``recall`` at ``threshold``."""
        n_bits = max(math.ceil(math.log2(max(n_vectors, 1) / BLOCK_ROWS)), 0)
        miss_probability = 1 - (1 - math.acos(threshold) / math.pi) ** n_bits
        return cls(
            n_bits,
            (
                math.ceil(math.log(1 - recall, miss_probability))
                if miss_probability
                else 1
            ),
        )

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Return each vector's bucket per table. Integer values keep it identical across tasks."""
        shape = (codes.shape[1], self.n_layouts * self.n_bits)
        normals = np.rint(np.random.default_rng(0).normal(scale=1_000, size=shape))
        sign_bits = (codes @ normals > 0).reshape(
            len(codes), self.n_layouts, self.n_bits
        )
        return sign_bits @ (1 << np.arange(self.n_bits))


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, cells: Cells = Cells()
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows are linked if and only if their double-precision cosine similarity is at least
    ``threshold``. ``n_links`` is the number of other rows linked directly, ``component_id`` is the
    smallest id in the connected component, and ``kept`` marks the row with that id.

    By default all pairs of distinct vectors are compared, so the cost is quadratic, although it is
    spread over equally sized tiles. For larger inputs, ``Cells.for_recall`` makes the cost almost
    linear in exchange for missing a configurable fraction of the links.

    Null, empty and zero vectors, and vectors with a null or non-finite component, are never
    linked. Neither are vectors of different dimensions. Repeated rows count as duplicates and each
    gets an output row. Null ids sort last. Other columns are ignored, and an empty input produces
    an empty result.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    items = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        row_key("vec_id", "embedding").alias("row_key"),
        F.when(is_valid, fingerprint("embedding")).alias("node"),
        "embedding",
    )
    deduplicated = collapse_exact_duplicates(items, "embedding").withColumn(
        "dim", F.size("embedding")
    )
    nodes = as_table(deduplicated, "vectors")

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, threshold, cells)

    codes = _build_code_blocks(nodes, cells)
    folder = new_scratch_path(nodes.sparkSession, "code-blocks")
    if is_arrow_accessible(nodes.sparkSession, folder):
        candidates = _find_candidates_via_files(
            codes, threshold, files.qualify_path(nodes.sparkSession, folder)
        )
    else:
        candidates = _find_candidates_via_shuffle(codes, threshold)
    candidate_vectors = candidates.join(
        nodes.select("node", "n_copies", "embedding"), "node"
    )
    link_stats = candidate_vectors.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, LINK_STATS_SCHEMA
    )
    return assign_duplicate_clusters(items, nodes, link_stats).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        "kept",
    )


def find_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float, same: bool = False
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the candidate matches of each left vector whose similarity may reach ``threshold``.

    Each result is the left row index, the right row indices and a mask of the guaranteed matches.
    Set ``same`` for a self-join, where each vector is compared only with the preceding ones.
    """
    # BLAS has no integer matmul, but floats represent these integer sums exactly.
    exact_dtype = (
        np.float32 if right.codes.shape[1] * _MAX_CODE**2 < 2**24 else np.float64
    )
    right_matrix = right.codes.astype(exact_dtype).T
    right_scales = right.scales.astype(exact_dtype)
    max_margins = _error_bound(left.errors, right.errors.max())
    for start in range(0, len(left.codes), _ROWS_PER_BATCH):
        rows = slice(start, start + _ROWS_PER_BATCH)
        right_stop = rows.stop if same else None
        products = left.codes[rows].astype(exact_dtype) @ right_matrix[:, :right_stop]
        products *= right_scales[:right_stop]
        if same:
            products[:, start:][np.triu_indices(len(products))] = -np.inf
        max_estimates = products.max(axis=1) * left.scales[rows]
        for row in start + np.flatnonzero(
            max_estimates + max_margins[rows] >= threshold
        ):
            estimates = products[row - start] * left.scales[row]
            right_rows = np.flatnonzero(estimates + max_margins[row] >= threshold)
            estimates = estimates[right_rows]
            margins = _error_bound(left.errors[row], right.errors[right_rows])
            is_candidate = estimates + margins >= threshold
            if is_candidate.any():
                yield row, right_rows[is_candidate], (estimates - margins >= threshold)[
                    is_candidate
                ]


def _build_code_blocks(nodes: DataFrame, cells: Cells) -> DataFrame:
    """Quantise each vector and, per LSH table, assign it to one of its bucket's ``n_blocks``."""
    schema = "node binary, dim int, codes binary, scales double, errors double, cells array<bigint>"
    vectors = nodes.select("node", "dim", "embedding")
    codes = as_table(vectors.mapInArrow(partial(_quantise, cells), schema), "codes")
    n_tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_rows = min(
        max(codes.count() / math.sqrt(2 * n_tasks), MIN_BLOCK_ROWS), BLOCK_ROWS
    )
    codes = codes.select("*", F.posexplode("cells").alias("layout", "cell")).drop(
        "cells"
    )
    rows_per_block = F.least(F.lit(block_rows), F.ceil(BLOCK_VALUES / F.col("dim")))
    block_counts = codes.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / rows_per_block).alias("n_blocks")
    )
    joined = splittable_join(codes, broadcast_if_small(block_counts), _CELL_KEY)
    return joined.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks"))


def _find_candidates_via_files(
    codes: DataFrame, threshold: float, folder: str
) -> DataFrame:
    """Find candidates by shuffling the codes once into Parquet files that tasks read directly."""
    partition_cols = [*_CELL_KEY, "block"]
    codes.repartition(*partition_cols).write.parquet(folder, partitionBy=partition_cols)
    blocks = as_table(codes.select(*partition_cols, "n_blocks").distinct(), "blocks")
    screen_fn = partial(_screen_blocks, threshold=threshold, folder=folder)
    return blocks.repartition(blocks.count() or 1).mapInArrow(
        screen_fn, _CANDIDATE_SCHEMA
    )


def _find_candidates_via_shuffle(codes: DataFrame, threshold: float) -> DataFrame:
    """Find candidates by shuffling codes to every tile, when tasks cannot read shared storage."""

    def screen(tile: pa.Table) -> pa.Table:
        return _screen_tile(tile, threshold)

    block = F.col("block")
    other_block = F.col("other")
    tile_rows = codes.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    tile_rows = tile_rows.select(
        *("node", *Quantised._fields, *_CELL_KEY),
        F.least(block, other_block).alias("host_block"),
        F.greatest(block, other_block).alias("visitor_block"),
        (block <= other_block).alias("is_host"),
    )
    return tile_rows.groupBy(*_TILE_KEY).applyInArrow(
        screen, tile_rows.drop(*Quantised._fields).schema
    )


def _screen_blocks(
    batches: Iterable[pa.RecordBatch], threshold: float, folder: str
) -> Iterator[pa.RecordBatch]:
    """Compare each block with itself and the next half of its bucket's blocks, wrapping around."""
    file_system, root = make_arrow_resolver()(folder)

    def read_block(block_info: dict, block: int) -> list[pa.Table]:
        path = "/".join(
            [
                root,
                *(f"{name}={block_info[name]}" for name in _CELL_KEY),
                f"block={block}",
            ]
        )
        may_be_empty = block != block_info["block"]
        entries = file_system.get_file_info(
            FileSelector(path, allow_not_found=may_be_empty)
        )
        return [
            pq.ParquetFile(entry.path, filesystem=file_system).read(
                ["node", *Quantised._fields]
            )
            for entry in entries
            if entry.base_name.startswith("part-")
        ]

    def add_tile_columns(rows: pa.Table, tile: dict, is_host: bool) -> pa.Table:
        for name in _TILE_KEY:
            rows = rows.append_column(name, pa.repeat(tile[name], len(rows)))
        return rows.append_column("is_host", pa.repeat(is_host, len(rows)))

    for block_info in (row for batch in batches for row in batch.to_pylist()):
        host_block = block_info["block"]
        n_blocks = block_info["n_blocks"]
        hosts = read_block(block_info, host_block)
        for offset in range((n_blocks + 1 + (2 * host_block < n_blocks)) // 2):
            tile = {
                **block_info,
                "host_block": host_block,
                "visitor_block": (host_block + offset) % n_blocks,
            }
            visitors = read_block(block_info, tile["visitor_block"]) if offset else []
            tables = [add_tile_columns(rows, tile, True) for rows in hosts]
            tables += [add_tile_columns(rows, tile, False) for rows in visitors]
            yield from _screen_tile(pa.concat_tables(tables), threshold).to_batches()


def _quantise(
    cells: Cells, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dim in batch["dim"].unique():
            rows = batch.filter(pc.equal(batch["dim"], dim))
            codes, scales, errors = Quantised.of(_to_embedding_matrix(rows))
            packed = pa.array([row.tobytes() for row in codes], pa.binary())
            columns = [
                rows["node"],
                rows["dim"],
                packed,
                scales,
                errors,
                cells.of(codes).tolist(),
            ]
            yield pa.record_batch(
                columns, names=["node", "dim", *Quantised._fields, "cells"]
            )


def _screen_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the rows that have a candidate match in the tile, without the quantised columns."""
    left, right = _split_join_sides(tile)
    candidates = tile.slice(0, 0)
    if len(left) and len(right):
        same = left is right
        right_mask = np.zeros(len(right), bool)
        left_mask = right_mask if same else np.zeros(len(left), bool)
        for row, right_rows, _ in find_candidate_pairs(
            _read_quantised_codes(left), _read_quantised_codes(right), threshold, same
        ):
            left_mask[row] = right_mask[right_rows] = True
        candidates = right.filter(right_mask)
        if not same:
            candidates = pa.concat_tables([candidates, left.filter(left_mask)])
    return candidates.drop_columns(list(Quantised._fields))


def _verify_candidates(tile: pa.Table, threshold: float, cells: Cells) -> pa.Table:
    """Verify a tile's candidates and return link stats, skipping pairs from earlier LSH tables."""
    left, right = _split_join_sides(tile)
    left_vectors = _rescale_rows(_to_embedding_matrix(left))
    right_vectors = _rescale_rows(_to_embedding_matrix(right))
    left_sq_norms = (left_vectors * left_vectors).sum(axis=1)
    right_sq_norms = (right_vectors * right_vectors).sum(axis=1)
    nodes = left["node"].to_pylist()
    n_copies = left["n_copies"].to_numpy()
    accumulator = LinkAccumulator(
        right["node"].to_pylist(), right["n_copies"].to_numpy()
    )
    quantised_sides = Quantised.of(left_vectors), Quantised.of(right_vectors)
    left_cells, right_cells = (
        cells.of(side.codes)[:, : tile["layout"][0].as_py()] for side in quantised_sides
    )
    for row, right_rows, is_match in find_candidate_pairs(
        *quantised_sides, threshold, left is right
    ):
        unverified = right_rows[~is_match]
        products = (right_vectors[unverified] * left_vectors[row]).sum(axis=1)
        is_match[~is_match] = (
            products / np.sqrt(right_sq_norms[unverified] * left_sq_norms[row])
            >= threshold
        )
        is_match &= (right_cells[right_rows] != left_cells[row]).all(axis=1)
        accumulator.link(nodes[row], n_copies[row], right_rows[is_match])
    schema = pa.schema(
        {"node": pa.binary(), "n_links": pa.int64(), "root": pa.binary()}
    )
    return pa.Table.from_batches(accumulator.rows(), schema)


def _split_join_sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the left (visitor) and right (host) rows, which are the same object in a self-join."""
    hosts = tile.filter(tile["is_host"]).sort_by("node")
    if tile["host_block"][0] == tile["visitor_block"][0]:
        return hosts, hosts
    return tile.filter(pc.invert(tile["is_host"])), hosts


def _read_quantised_codes(rows: pa.Table) -> Quantised:
    codes = np.frombuffer(b"".join(rows["codes"].to_numpy()), np.int8).reshape(
        len(rows), -1
    )
    return Quantised(codes, rows["scales"].to_numpy(), rows["errors"].to_numpy())


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless and prevents overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _error_bound(error: np.ndarray, other_error: np.ndarray) -> np.ndarray:
    return error + other_error + error * other_error + _EPSILON
