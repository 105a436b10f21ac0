"""Hard negative mining for (anchor, positive, negative) training triplets.

A positive shares the anchor's label. A hard negative has another label but scores almost as high.

The search is exact. Rows are indexed once, as blocks of binary codes in shared storage. Each task
holds one group of anchors in memory and streams the blocks from storage, so only the anchors are
shuffled. Popcounts give lower and upper bounds on each row's score, and the exact integer score is
computed only for rows that can still enter the top k.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.joins import union_all
from cutover.functions.workers import register_pickle_by_value
from cutover.llm.bit_codes import BinaryQuantiser, BinaryCodes
from cutover.llm.expressions import fingerprint
from cutover.session import run_concurrently
from cutover.sources.listing import make_arrow_resolver, is_arrow_accessible
from cutover.storage import files
from cutover.storage.scratch import as_table, new_scratch_path

register_pickle_by_value(__name__)

# With this many anchors per group, the cost of reading a block is negligible next to searching it.
GROUP_ANCHORS = 256

# Components and scores are int64, so their absolute values must be below this limit.
_MAX_INT64 = 2**63 - 1
# Memory overhead per anchor, excluding its vector, in 8-byte units.
_ANCHOR_OVERHEAD = 512
_BLOCK_SCHEMA = "n_rows bigint, block binary"
_SEARCH_RESULT_SCHEMA = (
    "anchor binary, place bigint, ids array<bigint>, scores array<bigint>"
)


@dataclass(frozen=True)
class MiningConfig:
    """Mining and partitioning settings. Partition sizes and ``n_codes`` do not affect results.

    Each component ``x`` is converted to ``floor(scale * x)``. A negative must score between
    ``min_percent`` and ``max_percent`` of its positive's score; rows above that range are more
    likely to be mislabelled than true negatives. ``anchor_bytes`` is the approximate memory limit
    for anchors per task. If tasks cannot read shared storage, the index is shuffled to them in
    slices of about ``slice_rows`` rows.
    """

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256
    n_codes: int = 4
    anchor_bytes: int = 256 * 2**20
    slice_rows: int = 500_000

    def __post_init__(self):
        counts = self.n_positives, self.n_negatives, self.scale, self.n_codes
        if min(*counts, self.anchor_bytes, self.slice_rows) < 1:
            raise ValueError("counts, scale and sizes must be at least 1")
        if not 0 <= self.min_percent <= self.max_percent < 200:
            raise ValueError("needs 0 <= min_percent <= max_percent < 200")


class Block(NamedTuple):
    """A batch of indexed rows whose vectors have the same dimension."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: BinaryCodes

    def to_bytes(self) -> bytes:
        """Serialise the block, downcasting its vectors to the smallest dtype that fits."""
        min_dtype = np.min_scalar_type(-1 - np.abs(self.vectors).max(initial=0))
        content = io.BytesIO()
        np.savez(
            content, self.ids, self.labels, self.vectors.astype(min_dtype), *self.codes
        )
        return content.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> "Block":
        """Deserialise a block written by ``to_bytes``."""
        ids, labels, vectors, *codes = np.load(io.BytesIO(content)).values()
        return cls(ids, labels, vectors, BinaryCodes(*codes))


class _VectorIndex(NamedTuple):
    """An index of ``n_rows`` rows, stored as blocks in ``n_files`` Parquet files in ``folder``."""

    folder: str
    n_files: int
    n_rows: int

    def blocks(self, slice_id: int, n_slices: int) -> Iterator[bytes]:
        """Stream the serialised blocks from one slice of the index files. Runs on executors."""
        file_system, root = make_arrow_resolver()(self.folder)
        entries = file_system.get_file_info(FileSelector(root))
        paths = sorted(
            entry.path for entry in entries if entry.base_name.startswith("part-")
        )
        if len(paths) != self.n_files:
            raise OSError(
                f"found {len(paths)} of the {self.n_files} files of {self.folder}"
            )
        for path in paths[slice_id::n_slices]:
            with pq.ParquetFile(
                path, filesystem=file_system, buffer_size=2**20
            ) as file:
                for batch in file.iter_batches(1, columns=["block"], use_threads=False):
                    yield from batch["block"].to_pylist()


class TopKCollector:
    """Tracks the top ``size`` rows in each score range for a single anchor."""

    def __init__(
        self,
        vector: np.ndarray,
        ranges: list[tuple[int, int]],
        size: int,
        quantiser: BinaryQuantiser,
    ):
        self.vector = vector
        self.size = size
        self._probe = quantiser.probe(vector)
        self._magnitude = sum(map(abs, vector.tolist()))
        self.lows, self.highs = np.array(ranges, np.int64).T
        self.ids = [np.empty(0, np.int64) for _ in ranges]
        self.scores = list(self.ids)

    def survivors(self, codes: BinaryCodes) -> np.ndarray:
        """Return a mask of the rows whose score bounds overlap at least one range."""
        lower, upper = self._probe.intervals(codes)
        return ((upper >= self.lows[:, None]) & (lower <= self.highs[:, None])).any(
            axis=0
        )

    def consider(self, block: Block, rows: np.ndarray) -> None:
        """Merge rows into the top k, raising each full range's lower bound to its k-th score."""
        rows = rows[
            self.survivors(
                BinaryCodes(*(part.take(rows, axis=-1) for part in block.codes))
            )
        ]
        rows, exact_scores = self._scored(block, rows)
        in_range = (exact_scores >= self.lows[:, None]) & (
            exact_scores <= self.highs[:, None]
        )
        for range_idx in np.flatnonzero(in_range.any(axis=1)):
            ids = np.concatenate(
                [self.ids[range_idx], block.ids[rows[in_range[range_idx]]]]
            )
            scores = np.concatenate(
                [self.scores[range_idx], exact_scores[in_range[range_idx]]]
            )
            top_k = np.lexsort((ids, -scores))[: self.size]
            self.ids[range_idx], self.scores[range_idx] = ids[top_k], scores[top_k]
            if len(top_k) == self.size:
                self.lows[range_idx] = self.scores[range_idx][-1]

    def _scored(self, block: Block, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and their exact scores, dropping rows whose score overflows int64.

        Falls back to arbitrary-precision integers when overflow is possible.
        """
        vectors = block.vectors[rows]
        if self._magnitude * np.iinfo(vectors.dtype).max < _MAX_INT64:
            return rows, vectors.astype(np.int64) @ self.vector
        exact_scores = vectors.astype(object) @ self.vector.astype(object)
        fits_int64 = abs(exact_scores) < _MAX_INT64
        return rows[fits_int64], exact_scores[fits_int64].astype(np.int64)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, settings: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` rows.

    Both inputs have the schema ``(vec_id, embedding, label)``, with integer ids and labels. Rows
    are scored by inner product with the anchor and ordered by score descending, then id ascending.
    Positives are the top rows with the anchor's label and a different id. For each positive, the
    negatives are the top rows with a different label in its score range, with ``rank`` from 1.

    A row is dropped if its id, label or vector is null, or if a component is null, non-finite or
    outside the int64 range after scaling. Scores are computed without overflow, and a pair is
    dropped if its score does not fit in int64. Zero and empty vectors score 0. Vectors of different
    dimensions are not compared. Anchors are deduplicated, whereas duplicate rows in ``vectors`` are
    ranked separately. Other columns are ignored. The result is empty if either input is empty.
    """
    queries = _scale_to_integers(anchors, settings).distinct()
    index, queries = run_concurrently(
        vectors.sparkSession,
        partial(_write_index, vectors, settings),
        partial(
            as_table,
            queries.withColumn("anchor", fingerprint(*queries.columns)),
            "anchors",
        ),
    )

    full_range = F.array(F.array(F.lit(-_MAX_INT64), F.lit(_MAX_INT64)))
    positives = _search_index(
        index, queries.withColumn("ranges", full_range), True, settings
    )
    sorted_positives = F.sort_array(
        F.collect_list(F.struct("rank", "id", "score"))
    ).alias("positives")
    ranges = F.transform(
        "positives", lambda positive: _negative_score_range(positive["score"], settings)
    )
    with_positives = queries.join(
        positives.groupBy("anchor").agg(sorted_positives), "anchor"
    )
    with_positives = as_table(with_positives.withColumn("ranges", ranges), "positives")

    negatives = _search_index(index, with_positives, False, settings)
    positive = F.get("positives", F.col("place"))
    anchor_lookup = with_positives.select(
        "anchor", F.col("id").alias("anchor_id"), "positives"
    )
    return negatives.join(anchor_lookup, "anchor").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _scale_to_integers(df: DataFrame, settings: MiningConfig) -> DataFrame:
    """Drop invalid rows and return ``(id, label, vector)`` with the vectors scaled to integers."""

    def apply_scale(value: Column) -> Column:
        return value.cast("double") * settings.scale

    # Null and NaN fail the comparison.
    fits_int64 = F.forall(
        "embedding", lambda value: F.abs(apply_scale(value)) < _MAX_INT64
    )
    scaled_df = df.filter(fits_int64).select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("label").cast("bigint"),
        F.transform("embedding", lambda value: F.floor(apply_scale(value))).alias(
            "vector"
        ),
    )
    return scaled_df.dropna(subset=["id", "label"])


def _write_index(vectors: DataFrame, settings: MiningConfig) -> _VectorIndex:
    spark = vectors.sparkSession
    encode_fn = partial(_encode_blocks, n_codes=settings.n_codes)
    folder = files.qualify_path(spark, new_scratch_path(spark, "bit-codes"))
    _scale_to_integers(vectors, settings).mapInArrow(
        encode_fn, _BLOCK_SCHEMA
    ).write.parquet(folder)
    n_rows = (
        spark.read.schema(_BLOCK_SCHEMA).parquet(folder).agg(F.sum("n_rows")).first()[0]
    )
    return _VectorIndex(
        folder, len(files.glob_paths(spark, folder, "part-*")), n_rows or 0
    )


def _negative_score_range(score: Column, settings: MiningConfig) -> Column:
    """Return the inclusive integer score range for negatives, given the positive's score."""
    one_percent = score.cast("decimal(19, 0)") / 100
    bounds = F.ceil(one_percent * settings.min_percent), F.floor(
        one_percent * settings.max_percent
    )
    clamped = (
        F.greatest(F.least(bound, F.lit(_MAX_INT64)), F.lit(-_MAX_INT64))
        for bound in bounds
    )
    return F.array(*clamped).cast("array<bigint>")


def _search_index(
    index: _VectorIndex, anchors: DataFrame, alike: bool, settings: MiningConfig
) -> DataFrame:
    """Return ``(anchor, place, id, score, rank)`` for the top rows per anchor and score range.

    ``place`` is the position in ``ranges``. ``alike`` selects positives rather than negatives.
    Groups and slices are hash-partitioned, so frequent labels or vectors do not cause skew.
    Each anchor is shuffled once per slice.
    """
    spark = anchors.sparkSession
    size = settings.n_positives if alike else settings.n_negatives
    is_streamed = is_arrow_accessible(spark, index.folder)
    n_groups, n_slices = _portions(index, anchors, is_streamed, settings)

    def bucket_and_replicate(
        df: DataFrame,
        key: str,
        bucket_dim: tuple[str, int],
        replica_dim: tuple[str, int],
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_dim[0], F.pmod(F.xxhash64(key), F.lit(bucket_dim[1])).cast("int")
        )
        return bucketed.withColumn(
            replica_dim[0], F.explode(F.sequence(F.lit(0), F.lit(replica_dim[1] - 1)))
        )

    group_dim = ("group", n_groups)
    slice_dim = ("slice", n_slices)
    queries = anchors.select("anchor", "id", "label", "vector", "ranges")
    inputs = [bucket_and_replicate(queries, "anchor", group_dim, slice_dim)]
    search_fn = partial(_search_slice, alike=alike, size=size, n_codes=settings.n_codes)
    if is_streamed:
        search_fn = partial(
            search_fn, stored_blocks=partial(index.blocks, n_slices=n_slices)
        )
    else:
        blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(index.folder)
        inputs.append(bucket_and_replicate(blocks, "block", slice_dim, group_dim))
    results = (
        union_all(inputs)
        .repartitionById(
            n_groups * n_slices, F.col("group") * n_slices + F.col("slice")
        )
        .sortWithinPartitions(F.isnull("anchor"))
        .mapInArrow(search_fn, _SEARCH_RESULT_SCHEMA)
        .select(
            "anchor",
            "place",
            F.inline(F.arrays_zip("ids", "scores")).alias("id", "score"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    )
    return results.withColumn("rank", rank).filter(F.col("rank") <= size)


def _portions(
    index: _VectorIndex, anchors: DataFrame, is_streamed: bool, settings: MiningConfig
) -> tuple[int, int]:
    """Return the number of anchor groups and the number of index slices.

    A streamed index is sliced only enough to give every core a task, so the shuffle size depends
    only on the anchors. A shuffled index is replicated to every group, so in that case the groups
    are as large as possible.
    """
    n_cores = anchors.sparkSession.sparkContext.defaultParallelism
    n_anchors, n_values = anchors.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("vector")))
    ).first()
    n_groups = (
        math.ceil(8 * (n_values + n_anchors * _ANCHOR_OVERHEAD) / settings.anchor_bytes)
        or 1
    )
    if not is_streamed:
        return n_groups, math.ceil(
            max(index.n_rows / settings.slice_rows, n_cores / n_groups)
        )
    n_groups = max(n_groups, math.ceil(n_anchors / GROUP_ANCHORS))
    n_slices = min(math.ceil(n_cores / n_groups), index.n_files or 1)
    return max(n_groups, n_cores // n_slices), n_slices


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], n_codes: int
) -> Iterator[pa.RecordBatch]:
    get_quantiser = cache(partial(BinaryQuantiser, n_codes=n_codes))
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique().to_pylist():
            rows = batch.filter(pc.equal(dims, dim))
            vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), dim)
            codes = get_quantiser(dim).encode(vectors)
            block = Block(
                rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, codes
            )
            yield pa.record_batch({"n_rows": [len(rows)], "block": [block.to_bytes()]})


def _search_slice(
    batches: Iterable[pa.RecordBatch],
    alike: bool,
    size: int,
    n_codes: int,
    stored_blocks: Callable[[int], Iterable[bytes]] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Search one index slice for the top rows of each anchor in the partition.

    All anchors must precede the blocks in ``batches``. If ``stored_blocks`` is given, the blocks
    are read from it instead.
    """

    def search_blocks(serialised_blocks: Iterable[bytes]) -> None:
        for block in map(Block.from_bytes, serialised_blocks):
            for _, anchor_id, label, collector in anchors:
                if len(collector.vector) == block.vectors.shape[1]:
                    same_label = block.labels == label
                    is_eligible = (
                        same_label & (block.ids != anchor_id) if alike else ~same_label
                    )
                    collector.consider(block, np.flatnonzero(is_eligible))

    get_quantiser = cache(partial(BinaryQuantiser, n_codes=n_codes))
    anchors = []
    slice_id = None
    for batch in batches:
        for row in batch.filter(batch["anchor"].is_valid()).to_pylist():
            vector = np.array(row["vector"], np.int64)
            collector = TopKCollector(
                vector, row["ranges"], size, get_quantiser(len(vector))
            )
            anchors.append((row["anchor"], row["id"], row["label"], collector))
            slice_id = row["slice"]
        if not stored_blocks:
            search_blocks(content.as_py() for content in batch["block"].drop_null())
    if stored_blocks and anchors:
        search_blocks(stored_blocks(slice_id))
    results = [
        {"anchor": anchor, "place": range_idx, "ids": ids, "scores": scores}
        for anchor, _, _, collector in anchors
        for range_idx, (ids, scores) in enumerate(zip(collector.ids, collector.scores))
        if len(ids)
    ]
    if results:
        yield pa.RecordBatch.from_pylist(results)
