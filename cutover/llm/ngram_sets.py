"""Executor-side steps of the Jaccard join: MinHash LSH sketching and exact verification."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cutover.functions.workers import register_pickle_by_value
from cutover.llm.links import LinkAccumulator
from cutover.llm.words import (
    lengths_to_offsets,
    iter_chunks,
    combine_hashes,
    hash_ngrams,
    split_words,
)

register_pickle_by_value(__name__)

SKETCH_SCHEMA = (
    "id bigint, row_key binary, node binary, n_ngrams bigint, buckets array<bigint>"
)

_PROBE_BATCH_SIZE = 256
_NGRAM_BATCH_SIZE = 2_048
_EPSILON = 1e-6


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``n_rows`` MinHashes of any band match."""

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the longest bands that reach ``recall``, to minimise false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for n_rows in range(max_hashes, 0, -1):
            for n_bands in range(1, max_hashes // n_rows + 1):
                if cls(n_bands, n_rows).recall(threshold) >= recall:
                    return cls(n_bands, n_rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands


def _hash_ngrams(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return each text's n-gram hashes in order. Short texts are padded to one n-gram."""
    words = split_words(pc.utf8_lower(texts))
    lengths = np.diff(words.bounds)
    padding = np.maximum(n - lengths, 0)
    word_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    offsets = lengths_to_offsets(lengths + padding)
    ngrams, starts = hash_ngrams(word_hashes, offsets, n)
    return [
        ngrams[start:end] for start, end in pairwise(np.searchsorted(starts, offsets))
    ]


def sketch(
    batches: Iterable[pa.RecordBatch], n: int, banding: Banding, seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash LSH buckets for ``(id, row_key, text)`` rows, as ``SKETCH_SCHEMA``."""
    n_bands, n_rows = banding
    factors, shifts = np.random.default_rng(seed).integers(
        2**32, size=(2, n_bands * n_rows)
    )
    permutations = list(zip((factors | 1).astype(np.uint32), shifts.astype(np.uint32)))
    for chunk in iter_chunks(batches):
        doc_ngrams = _hash_ngrams(chunk["text"], n)
        sizes = np.fromiter(map(len, doc_ngrams), np.int64)
        ngrams = (np.concatenate(doc_ngrams) >> np.uint64(32)).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1]
        permuted = np.empty_like(ngrams)
        minhashes = np.zeros((len(permutations), len(doc_ngrams)), np.uint64)
        for row, (factor, shift) in zip(minhashes, permutations):
            np.add(np.multiply(ngrams, factor, out=permuted), shift, out=permuted)
            row[:] = np.minimum.reduceat(permuted, starts)
        band_ids = np.broadcast_to(
            np.arange(1, n_bands + 1)[:, None], (n_bands, len(doc_ngrams))
        )
        buckets = combine_hashes(
            [band_ids, *minhashes.reshape(n_rows, n_bands, -1)]
        ).view(np.int64)
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "row_key": chunk["row_key"],
                "node": pa.array(map(xxhash.xxh3_128_digest, doc_ngrams), pa.binary()),
                "n_ngrams": sizes,
                "buckets": pa.array(list(np.ascontiguousarray(buckets.T))),
            }
        )


def consensus_ngrams(texts: pa.Array, n: int) -> bytes:
    """Return the serialised hashes of the n-grams that occur in more than half of the texts."""
    ngram_sets = list(map(np.unique, _hash_ngrams(texts, n)))
    ngrams, counts = np.unique(np.concatenate(ngram_sets), return_counts=True)
    return ngrams[2 * counts > len(ngram_sets)].tobytes()


def close_to_consensus(
    batches: Iterable[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose ``text`` is close enough to ``consensus`` that any two of them must match.

    If two sets together miss ``m`` of the ``c`` consensus n-grams and have ``e`` extra ones, their
    similarity is at least ``(c - m) / (c + e)``. Each set may use half of the error budget that
    keeps this bound above the threshold.
    """
    for chunk in iter_chunks(batches):
        is_close = []
        for ngrams, serialised in zip(
            _hash_ngrams(chunk["text"], n), chunk["consensus"]
        ):
            ngram_set = np.unique(ngrams)
            consensus = np.frombuffer(serialised.as_py(), np.uint64)
            n_shared = len(np.intersect1d(ngram_set, consensus, assume_unique=True))
            budget_used = (
                len(consensus) - n_shared + threshold * (len(ngram_set) - n_shared)
            )
            is_close.append(
                budget_used + _EPSILON < len(consensus) * (1 - threshold) / 2
            )
        yield chunk.drop_columns(["text", "consensus"]).filter(pa.array(is_close))


class _TileEntry(NamedTuple):
    tile: str
    role: str
    node: bytes
    n_copies: int
    grams: np.ndarray


class _InvertedIndex:
    """Inverted index over the n-gram sets on the build side of a tile."""

    def __init__(self, build_entries: Sequence[_TileEntry]):
        self.sizes, ngrams, self._holders = _build_postings(build_entries)
        self._grams, self._starts, self._counts = np.unique(
            ngrams, return_index=True, return_counts=True
        )

    def similarities(self, probe_entries: Sequence[_TileEntry]) -> np.ndarray:
        """Return the Jaccard similarity of each probe entry with each indexed entry.

        Intersection sizes are products of binary incidence matrices over the n-grams present on
        both sides. The similarity of an entry with itself is not meaningful.
        """
        sizes, ngrams, set_ids = _build_postings(probe_entries)
        term_ids = np.minimum(
            np.searchsorted(self._grams, ngrams), len(self._grams) - 1
        )
        n_self_matches = int(probe_entries[0].role == "peer")
        is_shared = (self._grams[term_ids] == ngrams) & (
            self._counts[term_ids] > n_self_matches
        )
        shared_terms, columns = np.unique(term_ids[is_shared], return_inverse=True)
        set_ids = set_ids[is_shared]
        intersections = np.zeros((len(probe_entries), len(self.sizes)))
        for start in range(0, len(shared_terms), _NGRAM_BATCH_SIZE):
            term_batch = shared_terms[start : start + _NGRAM_BATCH_SIZE]
            batch_slice = slice(
                *np.searchsorted(columns, [start, start + len(term_batch)])
            )
            probe_matrix = np.zeros((len(probe_entries), len(term_batch)), np.float32)
            probe_matrix[set_ids[batch_slice], columns[batch_slice] - start] = 1
            intersections += probe_matrix @ self._incidence(term_batch)
        return intersections / (sizes[:, None] + self.sizes - intersections)

    def _incidence(self, term_ids: np.ndarray) -> np.ndarray:
        counts = self._counts[term_ids]
        offsets = lengths_to_offsets(counts)
        postings = np.arange(offsets[-1]) + np.repeat(
            self._starts[term_ids] - offsets[:-1], counts
        )
        matrix = np.zeros((len(term_ids), len(self.sizes)), np.float32)
        matrix[np.repeat(np.arange(len(term_ids)), counts), self._holders[postings]] = 1
        return matrix


def _build_postings(
    entries: Sequence[_TileEntry],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set sizes, all n-grams in ascending order, and the set index of each n-gram."""
    sizes = np.array([len(entry.grams) for entry in entries])
    ngrams = np.concatenate([entry.grams for entry in entries])
    order = np.argsort(ngrams)
    return sizes, ngrams[order], np.repeat(np.arange(len(entries)), sizes)[order]


def _read_tile_entries(
    batches: Iterable[pa.RecordBatch], n: int
) -> Iterator[_TileEntry]:
    for chunk in iter_chunks(batches):
        columns = (
            chunk[name].to_pylist() for name in ("tile", "role", "node", "n_copies")
        )
        yield from map(
            _TileEntry, *columns, map(np.unique, _hash_ngrams(chunk["text"], n))
        )


def verify(
    batches: Iterable[pa.RecordBatch], n: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidates by exact Jaccard similarity and yield the accumulated links.

    Input rows are ``(tile, role, node, n_copies, text)`` and must be sorted in that column order.
    """
    for _, entries in groupby(_read_tile_entries(batches, n), attrgetter("tile")):
        yield from _verify_tile(entries, threshold)


def _verify_tile(
    entries: Iterable[_TileEntry], threshold: float
) -> list[pa.RecordBatch]:
    """Verify the candidate pairs of one tile.

    Build-side entries, if any, must come first. Only they are held in memory; the probe side
    (role ``visitor``) is streamed.
    """
    by_role = groupby(entries, attrgetter("role"))
    role, build_entries = next(by_role)
    if role == "visitor":
        return []
    build_entries = list(build_entries)
    index = _InvertedIndex(build_entries)
    links = LinkAccumulator(
        [e.node for e in build_entries], [e.n_copies for e in build_entries]
    )
    if role == "peer":
        for position, (entry, similarities) in enumerate(
            _compared(index, iter(build_entries))
        ):
            earlier_matches = np.flatnonzero(similarities[:position] >= threshold)
            links.link(entry.node, entry.n_copies, earlier_matches)
    for _, probe_entries in by_role:
        for probe, similarities in _compared(index, probe_entries):
            links.link(
                probe.node, probe.n_copies, np.flatnonzero(similarities >= threshold)
            )
    return links.rows()


def _compared(
    index: _InvertedIndex, entries: Iterator[_TileEntry]
) -> Iterator[tuple[_TileEntry, np.ndarray]]:
    while batch := list(islice(entries, _PROBE_BATCH_SIZE)):
        yield from zip(batch, index.similarities(batch))
