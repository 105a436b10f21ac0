"""Test that packing round-trips exactly and placement matches a brute-force reference."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cutover import InputError
from cutover.llm import queries
from cutover.llm.packing import SequencePacker, Piece, pack, pack_sequences
from tests.llm.corpus import create_documents_df, get_physical_plan, generate_text
from tests.support import sort_rows, tuples


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )

    def encode_text(text: str | None) -> bytes:
        encoded = tokenizer.encode(text or "", add_special_tokens=False)
        return np.array([*encoded.ids, 2], "<u4").tobytes()

    return encode_text


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


def test_placement_minimises_sum_of_squares():
    rng, packer, counts = random.Random(0), SequencePacker(24), Counter()

    def simulate_add(level: int, length: int) -> Counter:
        updated = counts - Counter([level]) + Counter([level + length])
        return updated - Counter({24: updated[24]})

    for doc_id in range(2_000):
        length = rng.randint(5, 24)
        levels = [level for level in (0, *counts) if level + length <= 24]
        best = min(
            levels,
            key=lambda x: (sum(n * n for n in simulate_add(x, length).values()), -x),
        )
        assert packer.best_level(length) == best
        completed = packer.add(Piece(doc_id, 0, length, bytes(4 * length)))
        counts = simulate_add(best, length)
        assert (len(completed), packer.n_open) == (best + length == 24, counts.total())


@pytest.mark.parametrize("fill_gaps", [True, False])
def test_pieces_reconstruct_every_document(spark, encode, fill_gaps):
    texts = [generate_text(seed, seed % 70) for seed in range(200)]
    texts += [
        None,
        "",
        " \n",
        generate_text(1, 20_000),
        "x" * 5_000,
        "<|endoftext|> ΟΔΟΣ é ́a",
    ]
    texts += [
        "It's\N{NO-BREAK SPACE}3.14,\r\n'tis 在庫 \N{BAR CHART}\x00 \N{EM SPACE} \x1c!"
    ]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1])]
    packed = pack(create_documents_df(spark, rows), size=128, fill_gaps=fill_gaps)
    pieces = packed.collect()

    expected = {doc_id: encode(text) for doc_id, text in rows}
    coverage = defaultdict(Counter)
    for piece in pieces:
        assert (
            piece.ids
            == expected[piece.doc_id][4 * piece.start :][: 4 * piece.length]
            != b""
        )
        assert 4 * piece.doc_tokens == len(expected[piece.doc_id])
        coverage[piece.doc_id].update(range(piece.start, piece.start + piece.length))
    for doc_id, n_rows in Counter(doc_id for doc_id, _ in rows).items():
        assert coverage[doc_id] == dict.fromkeys(
            range(len(expected[doc_id]) // 4), n_rows
        )

    assert max(get_sequence_lengths(pieces)) == 128
    if fill_gaps:
        assert sum(length < 128 for length in get_sequence_lengths(pieces)) <= 3
    else:
        assert all(piece.start % 128 == 0 for piece in pieces)


@pytest.mark.parametrize("packing", [pack, pack_sequences])
def test_empty_input_returns_no_rows(spark, packing):
    assert packing(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("file", ["missing.json", "README.md"])
def test_rejects_missing_or_invalid_tokenizer_file(spark, file):
    with pytest.raises(InputError):
        pack(create_documents_df(spark, []), file)


@pytest.mark.parametrize(
    "file",
    [
        "word_bpe_49k.json",
        "byte_bpe_50k.json",
        "byte_bpe_50k.tiktoken",
        "piece_bpe_32k.model",
    ],
)
def test_packed_token_ids_match_full_text_encoding(spark, file):
    texts = [generate_text(seed, seed % 50) for seed in range(60)] + [
        generate_text(1, 9_000)
    ]
    texts += [None, "", " \n", "def f():\n\n\treturn  1 \r\n", "在庫 \N{BAR CHART}"]
    rows = [*enumerate(texts), (None, "no id"), (1, texts[1])]
    # The tiktoken rank file shares its vocabulary with the JSON file of the same name.
    path = str(Path(os.environ["TOKENIZER_DIR"], file.replace(".tiktoken", ".json")))
    full_texts = [text or "" for _, text in rows]
    if file.endswith(".model"):
        encoded = SentencePieceProcessor(path).encode(full_texts)
    else:
        batch = Tokenizer.from_file(path).encode_batch(
            full_texts, add_special_tokens=False
        )
        encoded = [encoding.ids for encoding in batch]
    expected = [
        (doc_id, position, token)
        for (doc_id, _), ids in zip(rows, encoded)
        for position, token in enumerate([*ids, 7])
    ]

    docs = create_documents_df(spark, rows)
    actual = []
    sequences = pack_sequences(docs, file, size=96, end_id=7, pad_id=-1)
    for _, n_tokens, ids, pieces in sequences.collect():
        assert ids[n_tokens:] == [-1] * (96 - sum(piece.length for piece in pieces))
        for doc_id, start, length, offset in pieces:
            actual += [(doc_id, start + i, ids[offset + i]) for i in range(length)]
    assert sort_rows(actual) == sort_rows(expected)
    pieces_df = sequences.selectExpr("sequence_id", "inline(pieces)")
    assert tuples(pieces_df) == tuples(pack(docs, file, size=96), *pieces_df.columns)


def test_query_pads_less_than_one_sequence_and_avoids_shuffle(spark, folder_of, encode):
    data_dir = folder_of("sf0.001")
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    expected = {doc["doc_id"]: encode(doc["text"]) for doc in docs}
    packed = queries.packed_sequences(spark, data_dir)
    pieces = packed.collect()
    for piece in pieces:
        ids = expected[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        assert piece.ids_crc32 == zlib.crc32(ids)
    assert 4 * sum(get_sequence_lengths(pieces)) == sum(map(len, expected.values()))
    assert sum(4096 - length for length in get_sequence_lengths(pieces)) < 4096
    assert "Exchange" not in get_physical_plan(packed)


def test_low_max_open_tokens_adds_padding_without_dropping_tokens(spark, encode):
    texts = [generate_text(seed, 10 + seed % 30) for seed in range(300)]
    docs = create_documents_df(spark, enumerate(texts))
    low_cap_lengths, high_cap_lengths = (
        get_sequence_lengths(
            pack(docs, size=128, fill_gaps=False, max_open_tokens=cap).collect()
        )
        for cap in (256, 2**20)
    )
    assert (
        sum(low_cap_lengths)
        == sum(high_cap_lengths)
        == sum(len(encode(text)) // 4 for text in texts)
    )
    assert len(low_cap_lengths) > len(high_cap_lengths)
