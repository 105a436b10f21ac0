"""The words and n-grams of many texts at once, as Arrow and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cutover.functions.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# A task works on about this much text at a time, which bounds its memory. Texts are never cut.
CHUNK_BYTES = 3 * 2**20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``i`` consists of the ``distinct`` words numbered ``codes[bounds[i]:bounds[i + 1]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        """64 bits for each distinct word, the same in every task."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )

    def hashes(self) -> np.ndarray:
        """The hash of every word of every text."""
        return self.distinct_hashes[self.codes]


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in slices with about ``CHUNK_BYTES`` in their ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)
            # Arrow would otherwise hold on to what the slice's work has freed.
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at ASCII white space. Null and blank texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = lists.flatten().dictionary_encode()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def to_code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def find_word_spans(text: str) -> np.ndarray:
    """One row for each word of a text: its start and its exclusive end, in code points."""
    points = to_code_points(text)
    in_word = (points != 0x20) & ((points < 0x09) | (points > 0x0D))
    return np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each position, the number of the stretch in which it lies."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def combine_hashes(hashes: Iterable[np.ndarray]) -> np.ndarray:
    """Element by element, one 64-bit hash of several in their order."""
    first, *others = hashes
    result = first.astype(np.uint64)
    for other in others:
        result ^= result >> np.uint64(29)
        result *= np.uint64(_HASH_MULTIPLIER)
        result += other
    return result


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of ``n`` words within one text, and the word at which it starts."""
    starts = np.flatnonzero(
        np.arange(len(hashes)) + n <= np.repeat(bounds[1:], np.diff(bounds))
    )
    n_windows = max(len(hashes) - n + 1, 0)
    return (
        combine_hashes(hashes[shift : shift + n_windows] for shift in range(n))[starts],
        starts,
    )
