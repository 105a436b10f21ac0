"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

See Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin
packing", JACM 2006. The algorithm is online, so each partition packs its own documents as they
are tokenised and no shuffle is needed.
"""

from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.workers import register_pickle_by_value
from cutover.llm import vocabularies
from cutover.llm.vocabularies import ID_BYTES, Vocabulary
from cutover.llm.words import iter_chunks

register_pickle_by_value(__name__)

MAX_OPEN_TOKENS = 8 * 2**20
WORD_CACHE_SIZE = 1_200_000
TOKENIZER_FILE = "word_bpe_49k.json"

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PLACEMENT_COLUMNS = ("doc_id", "start", "length", "offset")
_NO_WINDOW = -(2**30)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in this piece."""
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> "Piece":
        """Return the slice ``[start, end)``, with offsets relative to this piece."""
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


class SequencePacker:
    """Online bin packer that tracks open context windows by fill level.

    ``add`` and ``close`` return the windows they complete.
    """

    def __init__(self, size: int):
        self.size = size
        self.n_open = 0
        self._windows: dict[int, list[list[Piece]]] = defaultdict(list)
        # Increase in the sum of squared counts when a fill level gains a window, and decrease
        # when it loses one. Empty and full windows are not counted.
        self._rise = np.array([1] * size + [0], np.int32)
        self._fall = np.array([0] + [_NO_WINDOW] * size, np.int32)

    def add(self, document: Piece) -> list[list[Piece]]:
        """Split off full windows and place the remainder to minimise the sum of squares."""
        pieces = (
            document.part(i, i + self.size)
            for i in range(0, document.length, self.size)
        )
        return [window for piece in pieces if (window := self._place(piece))]

    def best_level(self, length: int) -> int:
        """Return the best fill level to add ``length`` tokens to. Ties go to the highest level."""
        max_level = self.size - length
        cost_deltas = self._rise[length:] - self._fall[: max_level + 1]
        return max_level - int(cost_deltas[::-1].argmin())

    def close(self, fill_gaps: bool) -> list[list[Piece]]:
        """Flush all open windows. With ``fill_gaps``, split the emptiest to fill the others."""
        levels = sorted(
            (lvl for lvl, group in self._windows.items() for _ in group), reverse=True
        )
        windows = deque(map(self._take, levels))
        closed = []
        while windows:
            closed.append(window := windows.popleft())
            gap = self.size - sum(piece.length for piece in window)
            while fill_gaps and gap and windows:
                piece = windows[-1].pop()
                if piece.length > gap:
                    windows[-1].append(piece.part(gap, piece.length))
                elif not windows[-1]:
                    windows.pop()
                window.append(piece.part(0, gap))
                gap -= window[-1].length
        return closed

    def _place(self, piece: Piece) -> list[Piece] | None:
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        level += piece.length
        if level == self.size:
            return window
        self._windows[level].append(window)
        self._recount(level, 1)
        return None

    def _take(self, level: int) -> list[Piece]:
        window = self._windows[level].pop()
        self._recount(level, -1)
        return window

    def _recount(self, level: int, delta: int) -> None:
        n_windows = len(self._windows[level])
        self._rise[level] = 2 * n_windows + 1
        self._fall[level] = 2 * n_windows - 1 if n_windows else _NO_WINDOW
        self.n_open += delta


def pack(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    size: int = 4096,
    end_id: int = 2,
    fill_gaps: bool = True,
    max_open_tokens: int = MAX_OPEN_TOKENS,
) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per piece.

    The output columns are ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.
    Each document is encoded as its token ids followed by ``end_id``, and every token belongs to
    exactly one piece. ``ids`` stores them as little-endian 32-bit integers. The pieces of a
    sequence are contiguous from ``offset`` 0 and total at most ``size`` tokens. Sequence ids are
    unique but not consecutive.

    Documents longer than ``size`` are split. With ``fill_gaps``, some documents in the windows
    still open at the end of a partition are split too, so that at most one window is left partly
    filled. A task also flushes this way whenever the capacity of its open windows reaches
    ``max_open_tokens``, which bounds memory without dropping tokens. ``tokenizer_file`` can be any
    file that ``vocabularies.load`` supports; the tokenizer adds no special tokens.

    Null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    ddl = ", ".join(f"{name} bigint" for name in _NUMERIC_COLUMNS) + ", ids binary"
    return _packed(
        docs,
        tokenizer_file,
        size,
        end_id,
        fill_gaps,
        max_open_tokens,
        _to_piece_batch,
        ddl,
    )


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str = TOKENIZER_FILE,
    size: int = 4096,
    end_id: int = 2,
    fill_gaps: bool = True,
    pad_id: int = 0,
    max_open_tokens: int = MAX_OPEN_TOKENS,
) -> DataFrame:
    """Pack documents like ``pack``, but return one training-ready row per sequence.

    The output columns are ``(sequence_id, n_tokens, input_ids, pieces)``. ``input_ids`` holds
    ``n_tokens`` token ids, right-padded to ``size`` with ``pad_id``. ``pieces`` lists each piece's
    ``(doc_id, start, length, offset)`` in order, so attention masks and position ids can be reset
    at document boundaries. Edge cases are handled as in ``pack``, and no shuffle is needed.
    """
    piece_fields = ", ".join(f"{name}: bigint" for name in _PLACEMENT_COLUMNS)
    array_columns = f"input_ids array<int>, pieces array<struct<{piece_fields}>>"
    schema = f"sequence_id bigint, n_tokens bigint, {array_columns}"
    to_batch = partial(_to_sequence_batch, size=size, pad_id=pad_id)
    return _packed(
        docs, tokenizer_file, size, end_id, fill_gaps, max_open_tokens, to_batch, schema
    )


def _packed(
    docs: DataFrame,
    tokenizer_file: str,
    size: int,
    end_id: int,
    fill_gaps: bool,
    max_open_tokens: int,
    to_batch: Callable[[Iterable[tuple[list[Piece], int]]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    if size < 1:
        raise ValueError("size must be positive")
    vocabulary = vocabularies.load(docs.sparkSession, tokenizer_file, WORD_CACHE_SIZE)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence_ids = SequencePacker(size), None
        for chunk in iter_chunks(batches):
            sequence_ids = sequence_ids or count(chunk["partition"][0].as_py() << 32)
            completed = []
            for document in _tokenise_chunk(chunk, vocabulary, end_id):
                completed += packer.add(document)
                if packer.n_open * size >= max_open_tokens:
                    completed += packer.close(fill_gaps)
            if completed:
                yield to_batch(zip(completed, sequence_ids))
        if packer.n_open:
            yield to_batch(zip(packer.close(fill_gaps), sequence_ids))

    return (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        # Sort by hash: packing works best in random order, but task retries must be deterministic.
        .sortWithinPartitions(F.xxhash64("doc_id"), "text")
        .withColumn("partition", F.spark_partition_id())
        .mapInArrow(pack_partition, schema)
    )


def _tokenise_chunk(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, end_id: int
) -> Iterator[Piece]:
    ids, offsets = vocabulary.encode_whole(chunk["text"])
    ids = ids.astype("<u4", copy=False)
    offsets = offsets.tolist()
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    for doc_id, start, end in zip(chunk["doc_id"].to_pylist(), offsets, offsets[1:]):
        yield Piece(doc_id, 0, end - start + 1, ids[start:end].tobytes() + eos_bytes)


def _to_piece_batch(windows: Iterable[tuple[list[Piece], int]]) -> pa.RecordBatch:
    numeric_rows, ids = [], []
    for window, sequence_id in windows:
        offset = 0
        for doc_id, start, doc_tokens, piece_ids in window:
            length = len(piece_ids) // ID_BYTES
            numeric_rows.append(
                (doc_id, start, length, doc_tokens, sequence_id, offset)
            )
            ids.append(piece_ids)
            offset += length
    columns = [pa.array(column, pa.int64()) for column in zip(*numeric_rows)]
    return pa.record_batch(
        [*columns, pa.array(ids, pa.binary())], names=[*_NUMERIC_COLUMNS, "ids"]
    )


def _to_sequence_batch(
    windows: Iterable[tuple[list[Piece], int]], size: int, pad_id: int
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in windows:
        ids = np.full(size, pad_id, np.int32)
        placements = []
        offset = 0
        for piece in window:
            ids[offset : offset + piece.length] = np.frombuffer(piece.ids, "<u4")
            placements.append((piece.doc_id, piece.start, piece.length, offset))
            offset += piece.length
        rows.append((sequence_id, offset, ids, placements))
    types = {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "input_ids": pa.list_(pa.int32()),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()))),
    }
    return pa.record_batch(
        list(map(pa.array, zip(*rows), types.values())), names=list(types)
    )
