"""Test hard-negative mining against brute force, and the score bounds that make it exact."""

import math
import random

import numpy as np
import pytest

from cutover.llm import hard_negatives
from cutover.llm.bit_codes import BinaryQuantiser
from cutover.llm.hard_negatives import (
    Block,
    MiningConfig,
    TopKCollector,
    mine_hard_negatives,
)
from cutover.llm.tables import LABELLED_EMBEDDINGS, read
from cutover.sources.listing import SCHEMES_SETTING
from tests.llm.corpus import create_df, get_physical_plan
from tests.support import sort_rows, tuples

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(
    rows: list[tuple], anchors: list[tuple], settings: MiningConfig
) -> list[tuple]:
    def quantise_valid_rows(input_rows: list[tuple]) -> list[tuple]:
        return [
            (vec_id, tuple(math.floor(settings.scale * x) for x in vector), label)
            for vec_id, vector, label in input_rows
            if None not in (vec_id, vector, label)
            and all(x is not None and abs(settings.scale * x) < 2**63 for x in vector)
        ]

    triplets = []
    candidates = quantise_valid_rows(rows)
    for anchor_id, anchor, anchor_label in set(quantise_valid_rows(anchors)):
        scored = [
            (sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in candidates
            if len(vector) == len(anchor)
        ]
        scored = [row for row in scored if abs(row[0]) < 2**63]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [row for row in scored if row[2] and row[1] != anchor_id]
        for score, positive_id, _ in positives[: settings.n_positives]:
            low, high = settings.min_percent * score, settings.max_percent * score
            negatives = [
                row for row in scored if not row[2] and low <= 100 * row[0] <= high
            ]
            triplets += [
                (anchor_id, positive_id, rank, negative[1], score, negative[0])
                for rank, negative in enumerate(negatives[: settings.n_negatives], 1)
            ]
    return sort_rows(triplets)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    centroid = [rng.gauss(0, 1) for _ in range(70)]
    vectors = [[x + rng.gauss(0, 1) for x in centroid] for _ in range(200)] + [
        centroid
    ] * 100
    # Few distinct values, so most scores tie and many are zero or negative.
    vectors += [[rng.randint(-2, 2) / 256 for _ in range(3)] for _ in range(100)]
    vectors += (
        [[rng.uniform(4e6, 5e6), 3e6] for _ in range(20)] + [[]] * 8 + [[0.0] * 70] * 8
    )
    vectors += [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0], [1e30, 1.0]] * 3
    rows = [(i - 20, vector, rng.randrange(3)) for i, vector in enumerate(vectors)]
    rows += [(900, [1.0], 0), (901, [-1.0], 0), (902, [-0.9], 1), (903, centroid, 9)]
    return rows + rows[:12] + [(None, centroid, 0), (906, centroid, None)]


@pytest.mark.parametrize(
    "settings",
    [
        MiningConfig(),
        MiningConfig(2, 3, 50, 95, n_codes=1, anchor_bytes=250_000, slice_rows=100),
    ],
    ids=["standard", "one code in many portions"],
)
def test_edge_cases_match_brute_force(spark, settings):
    rows = make_edge_case_rows()
    anchors = [row for row in rows if (row[0] or 0) % 3 == 0]
    result_df = mine_hard_negatives(
        create_df(spark, SCHEMA, rows), create_df(spark, SCHEMA, anchors), settings
    )
    assert tuples(result_df) == brute_force_triplets(rows, anchors, settings) != []
    assert not [
        join_type
        for join_type in ("Cartesian", "NestedLoop")
        if join_type in get_physical_plan(result_df)
    ]


@pytest.mark.parametrize(
    "settings", [MiningConfig(), MiningConfig(min_percent=30, max_percent=199)]
)
def test_large_norm_vectors_are_included_unless_score_overflows(spark, settings):
    rng = random.Random(1)
    magnitudes = [1, 2e7, 1e12, 3e16] * 15
    vectors = [
        [magnitude * rng.uniform(0.2, 1) for _ in range(2)] for magnitude in magnitudes
    ]
    # In the first vector's dot product with either other, two terms overflow but the sum does not.
    vectors += [[1e9, -1e9, 1], [1e9, 1e9, 1], [1e9, 1e9, 0.9]]
    rows = [
        (i, list(map(float, vector)), i // 31 % 2) for i, vector in enumerate(vectors)
    ]
    actual = tuples(
        mine_hard_negatives(*[create_df(spark, SCHEMA, rows)] * 2, settings)
    )
    assert actual == brute_force_triplets(rows, rows, settings)
    assert (60, 61, 1, 62, 256 * 256, 256 * 230) in actual
    assert max(row[4] for row in actual) > 2**62


def test_index_is_shuffled_when_tasks_cannot_read_shared_storage(spark, settings):
    settings({SCHEMES_SETTING: ""})
    rows = make_edge_case_rows()
    config = MiningConfig(anchor_bytes=250_000, slice_rows=100)
    vectors_df = create_df(spark, SCHEMA, rows)
    anchors_df = create_df(spark, SCHEMA, rows[::3])
    result_df = mine_hard_negatives(vectors_df, anchors_df, config)
    assert tuples(result_df) == brute_force_triplets(rows, rows[::3], config) != []
    assert [path for path in result_df.inputFiles() if "bit-codes" in path]
    assert mine_hard_negatives(vectors_df.limit(0), anchors_df).isEmpty()


def test_large_anchor_set_is_shuffled_once_without_shuffling_index(spark, monkeypatch):
    def spy_portions(*args) -> tuple[int, int]:
        partition_counts.append(original_portions(*args))
        return partition_counts[-1]

    partition_counts = []
    original_portions = hard_negatives._portions
    rows = make_edge_case_rows()
    monkeypatch.setattr(hard_negatives, "_portions", spy_portions)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 20)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    result_df = mine_hard_negatives(
        create_df(spark, SCHEMA, rows), create_df(spark, SCHEMA, rows[:100])
    )
    assert (
        tuples(result_df)
        == brute_force_triplets(rows, rows[:100], MiningConfig())
        != []
    )
    assert partition_counts == [(5, 1), (5, 1)]
    assert not [path for path in result_df.inputFiles() if "bit-codes" in path]


def test_missing_index_files_raise_error(tmp_path):
    index = hard_negatives._VectorIndex(tmp_path.as_uri(), n_files=2, n_rows=10)
    with pytest.raises(OSError, match="0 of the 2 files"):
        list(index.blocks(0, 1))


def test_empty_vectors_or_anchors_return_no_rows(spark):
    vectors_df = create_df(spark, SCHEMA, make_edge_case_rows()[:9])
    empty_df = create_df(spark, SCHEMA, [])
    assert mine_hard_negatives(vectors_df, empty_df).isEmpty()
    assert mine_hard_negatives(empty_df, vectors_df).isEmpty()


@pytest.mark.parametrize("n_codes", [1, 4, 40])
@pytest.mark.parametrize("dim", [0, 1, 64, 200])
def test_dot_products_are_within_bounds(dim, n_codes):
    rng = np.random.default_rng(dim)
    vectors = rng.integers(-300, 300, (60, dim)) * rng.integers(0, 10_000, (60, 1))
    vectors = np.concatenate(
        [vectors, -vectors, 0 * vectors[:1], np.eye(3, dim, dtype=int)]
    )
    quantiser = BinaryQuantiser(dim, n_codes)
    codes = quantiser.encode(vectors)
    for query in vectors[::3]:
        lower, upper = quantiser.probe(query).intervals(codes)
        assert ((lower <= vectors @ query) & (vectors @ query <= upper)).all()


def test_most_rows_are_pruned_once_top_k_is_full():
    vectors = (
        np.random.default_rng(0).normal(scale=32, size=(10_001, 64)).astype(np.int64)
    )
    quantiser = BinaryQuantiser(64, MiningConfig().n_codes)
    ids = np.arange(10_000)
    block = Block.from_bytes(
        Block(ids, ids, vectors[1:], quantiser.encode(vectors[1:])).to_bytes()
    )
    top_k = TopKCollector(vectors[0], [(0, 10**9)], 5, quantiser)
    top_k.consider(block, ids)
    assert top_k.scores[0].tolist() == sorted(vectors[1:] @ vectors[0])[:-6:-1]
    assert top_k.survivors(block.codes).mean() < 0.05


def test_sample_embeddings_match_brute_force(spark, folder_of):
    vectors_df = read(spark, folder_of("sf0.001"), LABELLED_EMBEDDINGS)
    anchors_df = vectors_df.filter("vec_id % 100 = 0")
    inputs = (
        tuples(df, "vec_id", "embedding", "label") for df in (vectors_df, anchors_df)
    )
    assert (
        tuples(mine_hard_negatives(vectors_df, anchors_df))
        == brute_force_triplets(*inputs, MiningConfig())
        != []
    )
