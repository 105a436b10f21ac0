"""Wrappers for public tokenizers that encode either whole texts or individual words with caching."""

import base64
import os
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from cutover.errors import InputError
from cutover.functions.workers import register_pickle_by_value
from cutover.llm.words import TokenizedTexts, lengths_to_offsets, split_words

register_pickle_by_value(__name__)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20
ID_BYTES = 4

# Pre-tokenization pattern that byte-level BPE rank files expect to be applied before merging.
_RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORDS_PER_CALL = 256
# Words never contain a newline, so a dedicated newline token can delimit them in a batched call.
_SEPARATOR = "\n"


class _Memory(NamedTuple):
    """Cache of words and packed token ids in insertion order; ``entries`` indexes them by hash."""

    words: pa.Array = pa.array([], pa.large_string())
    ids: pa.Array = pa.array([], pa.large_binary())
    hashes: np.ndarray = np.empty(0, np.uint64)
    entries: np.ndarray = np.empty(0, np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache index of each word, or -1 on a miss."""
        if not len(self.entries):
            return np.full(len(words), -1)
        candidates = self.entries.take(
            np.searchsorted(self.hashes, hashes), mode="clip"
        )
        return np.where(pc.equal(self.words.take(candidates), words), candidates, -1)

    def extended(self, words: pa.Array, ids: pa.Array, hashes: np.ndarray) -> "_Memory":
        """Return a copy with new words added. The words must be sorted by ascending hash."""
        insert_positions = np.searchsorted(self.hashes, hashes)
        return _Memory(
            pa.concat_arrays([self.words, words]),
            pa.concat_arrays([self.ids, ids]),
            np.insert(self.hashes, insert_positions, hashes),
            np.insert(
                self.entries, insert_positions, len(self.words) + np.arange(len(words))
            ),
        )

    def earliest(self, n: int) -> "_Memory":
        """Return a cache of only the first ``n`` words inserted, which include the common ones."""
        keep_mask = self.entries < n
        return _Memory(
            self.words[:n],
            self.ids[:n],
            self.hashes[keep_mask],
            self.entries[keep_mask],
        )


class Vocabulary(ABC):
    """A tokenizer file with a token id cache for up to ``max_words`` words.

    The file is broadcast, so executors need no local copy. A Python worker reuses the broadcast
    value across tasks, along with the parsed tokenizer and cache stored in it, so common words
    are encoded only once.
    """

    def __init__(self, spark: SparkSession, content: bytes, max_words: int):
        self._shared = spark.sparkContext.broadcast({"content": content})
        self._max_words = max_words

    @property
    def tokenizer(self):
        """The underlying library's tokenizer, parsed on first access."""
        worker_state = self._shared.value
        if "parsed" not in worker_state:
            worker_state["parsed"] = self._parse(worker_state["content"])
        return worker_state["parsed"]

    def encode(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        worker_state = self._shared.value
        cache = worker_state.pop("memory", _Memory())
        if len(cache.words) > self._max_words:
            cache = cache.earliest(self._max_words * 3 // 4)
        order = np.argsort(words.distinct_hashes)
        distinct = words.distinct.take(order).cast(pa.large_string())
        hashes = words.distinct_hashes[order]
        cache_indices = cache.find(distinct, hashes)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cache.words) + np.arange(len(misses))
        if len(misses):
            uncached_words = distinct.take(misses)
            ids = _packed(
                *self._encode_each(
                    uncached_words.to_numpy(zero_copy_only=False).tolist()
                )
            )
            cache = cache.extended(uncached_words, ids, hashes[misses])
        worker_state["memory"] = cache

        indices_by_code = np.empty_like(cache_indices)
        indices_by_code[order] = cache_indices
        _, byte_offsets, data = cache.ids.take(indices_by_code[words.codes]).buffers()
        text_offsets = np.frombuffer(byte_offsets, np.int64)[words.bounds] // ID_BYTES
        return np.frombuffer(data or b"", np.uint32, text_offsets[-1]), text_offsets

    def encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but return the exact token ids a model sees, including whitespace."""
        ids = [
            np.array(self._encode_text(text or ""), np.uint32)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def byte_ids(self) -> list[int]:
        """Return the ids of the byte-fallback tokens used for out-of-vocabulary characters."""
        return []

    @abstractmethod
    def _parse(self, content: bytes): ...

    @abstractmethod
    def _encode_text(self, text: str) -> list[int]: ...

    @abstractmethod
    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the offsets of each word."""


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece ``.model`` file."""

    def byte_ids(self) -> list[int]:
        ids = self.tokenizer.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        return list(filter(self.tokenizer.is_byte, ids))

    def _parse(self, content: bytes):
        return sentencepiece.SentencePieceProcessor(model_proto=content)

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = pa.array(
            self.tokenizer.encode(words, num_threads=1), pa.large_list(pa.uint32())
        )
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()


class TiktokenVocabulary(Vocabulary):
    """A byte-level ``.tiktoken`` file. Each word is encoded with a leading space."""

    def byte_ids(self) -> list[int]:
        return [
            self.tokenizer.encode_single_token(bytes([byte]))
            for byte in range(0x80, 0x100)
        ]

    def _parse(self, content: bytes):
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        special_tokens = {_SEPARATOR: max(ranks.values()) + 1}
        return tiktoken.Encoding(
            "ranks",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode_ordinary(text)

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        def encode(batch: Sequence[str]) -> np.ndarray:
            text = " " + f"{_SEPARATOR} ".join(batch) + _SEPARATOR
            return self.tokenizer.encode_to_numpy(text, allowed_special="all")

        return _batch_encode(words, encode, self.tokenizer.max_token_value)


class JsonVocabulary(Vocabulary):
    """A ``.json`` file for the Hugging Face ``tokenizers`` library."""

    def __init__(self, spark: SparkSession, content: bytes, max_words: int):
        super().__init__(spark, content, max_words)
        tokenizer = _load_plain_tokenizer(content)
        probe = " It's one,\ttwo  3\n\nfour. "
        text_encoding, *word_encodings = tokenizer.encode_batch_fast(
            [probe, *probe.split()], add_special_tokens=False
        )
        self._drops_white_space = text_encoding.ids == [
            token for encoding in word_encodings for token in encoding.ids
        ]

    def encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Use the faster, equivalent per-word encoding if the tokenizer discards whitespace."""
        if self._drops_white_space:
            return self.encode(split_words(texts))
        return super().encode_whole(texts)

    def _parse(self, content: bytes):
        tokenizer = _load_plain_tokenizer(content)
        tokenizer.add_tokens([tokenizers.AddedToken(_SEPARATOR, normalized=False)])
        return tokenizer

    def _encode_text(self, text: str) -> list[int]:
        worker_state = self._shared.value
        if "plain" not in worker_state:
            worker_state["plain"] = _load_plain_tokenizer(worker_state["content"])
        return (
            worker_state["plain"]
            .encode_batch_fast([text], add_special_tokens=False)[0]
            .ids
        )

    def _encode_each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        def encode(batch: Sequence[str]) -> np.ndarray:
            text = _SEPARATOR.join(batch) + _SEPARATOR
            (encoding,) = self.tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            return np.array(encoding.ids, np.uint32)

        return _batch_encode(words, encode, self.tokenizer.token_to_id(_SEPARATOR))


_VOCABULARY_BY_EXTENSION = {
    ".model": SentencePieceVocabulary,
    ".tiktoken": TiktokenVocabulary,
    ".json": JsonVocabulary,
}


def load(spark: SparkSession, file: str, max_words: int) -> Vocabulary:
    """Load a tokenizer file. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    path = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), file)
    if path.suffix not in _VOCABULARY_BY_EXTENSION or not path.is_file():
        raise InputError(
            f"{path} is not a tokenizer file ({', '.join(_VOCABULARY_BY_EXTENSION)})"
        )
    if path.stat().st_size > MAX_FILE_BYTES:
        raise InputError(
            f"{path} is larger than the {MAX_FILE_BYTES} bytes that can be shipped"
        )
    return _VOCABULARY_BY_EXTENSION[path.suffix](spark, path.read_bytes(), max_words)


def _load_plain_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _batch_encode(
    words: list[str], encode: Callable[[Sequence[str]], np.ndarray], separator_id: int
) -> tuple[np.ndarray, np.ndarray]:
    batch_starts = range(0, len(words), _WORDS_PER_CALL)
    ids = np.concatenate(
        [encode(words[start : start + _WORDS_PER_CALL]) for start in batch_starts]
    )
    word_ends = np.flatnonzero(ids == separator_id)
    return np.delete(ids, word_ends), lengths_to_offsets(
        np.diff(word_ends, prepend=-1) - 1
    )


def _packed(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ID_BYTES), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
