"""Test near-duplicate vector detection against a double-precision all-pairs comparison."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutover.llm import embeddings, queries
from cutover.llm.embeddings import (
    Cells,
    Quantised,
    find_near_duplicate_vectors,
    find_candidate_pairs,
)
from cutover.sources.listing import SCHEMES_SETTING
from tests.llm.corpus import brute_force_clusters, create_df, run_sql_statement
from tests.support import assert_tables_equal, sort_rows, tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def is_link(left: list | None, right: list | None) -> bool:
    if not left or not right or len(left) != len(right) or None in left + right:
        return False
    norms = math.hypot(*left), math.hypot(*right)
    if not all(0 < norm < math.inf for norm in norms):
        return False
    return math.fsum(a / norms[0] * (b / norms[1]) for a, b in zip(left, right)) >= 0.9


def make_edge_case_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(6, 24))
    threshold_angle = math.acos(0.9)
    angles = (
        0,
        threshold_angle - 1e-9,
        -threshold_angle - 1e-9,
        2 * threshold_angle - 2e-9,
    )
    vectors = [
        # Most pairs within these clusters have a cosine similarity close to the threshold.
        *(
            np.repeat(centroids, 30, axis=0) + 0.33 * rng.normal(size=(180, 24))
        ).tolist(),
        *([math.cos(angle), math.sin(angle)] for angle in angles),
        *([1.0, 2.0, 3.0],) * 3,
        *([1e200, 2e200, 3e200], [1e-200, 2e-200, 3e-200], [-1.0, -2.0, -3.0]),
        *(
            None,
            [],
            [0.0] * 3,
            [1.0, None, 3.0],
            [1.0, math.nan, 3.0],
            [1.0, math.inf, 3.0],
        )
        * 2,
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [*rows, rows[0], (None, vectors[1]), (rows[2][0], [5.0])]


@pytest.mark.parametrize(
    ("block_rows", "schemes"),
    [(embeddings.BLOCK_ROWS, "file"), (32, "file"), (40, "file"), (32, "none")],
    ids=["one block", "six blocks", "five blocks", "shuffled to the tiles"],
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, request, block_rows, schemes
):
    request.getfixturevalue("settings")({SCHEMES_SETTING: schemes})
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rows = make_edge_case_rows()
    actual = tuples(find_near_duplicate_vectors(create_df(spark, SCHEMA, rows)))
    assert [row[:3] for row in actual] == sort_rows(brute_force_clusters(rows, is_link))
    assert all(
        is_kept == (vec_id == component) for vec_id, _, component, is_kept in actual
    )


def test_cell_partitioning_finds_all_links_without_double_counting(spark):
    cells = Cells.for_recall(8 * embeddings.BLOCK_ROWS, threshold=0.9, recall=0.999_999)
    assert cells == (3, 14)
    rows = make_edge_case_rows()
    actual = tuples(
        find_near_duplicate_vectors(create_df(spark, SCHEMA, rows), cells=cells).drop(
            "kept"
        )
    )
    assert actual == sort_rows(brute_force_clusters(rows, is_link))


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2**32), st.sampled_from([1, 3, 64, 1_500]), st.floats(-0.5, 1))
def test_prefilter_has_no_false_negatives_and_confirms_only_true_matches(
    seed, dim, threshold
):
    rng = np.random.default_rng(seed)
    vectors = rng.standard_cauchy(dim) + rng.standard_cauchy((150, dim))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_match = np.tril(unit_vectors @ unit_vectors.T >= threshold, -1)
    is_candidate, is_confirmed = np.zeros((2, *is_match.shape), bool)
    codes = Quantised.of(vectors)
    for row, candidates, confirmed_mask in find_candidate_pairs(
        codes, codes, threshold, same=True
    ):
        is_candidate[row, candidates], is_confirmed[row, candidates] = (
            True,
            confirmed_mask,
        )
    assert (is_confirmed <= is_match).all()
    assert (is_match <= is_candidate).all()


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_df(spark, SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark, folder_of):
    data_dir = folder_of("sf0.001")
    expected = run_sql_statement("near_duplicate_embeddings", data_dir)
    assert_tables_equal(queries.near_duplicate_embeddings(spark, data_dir), expected)
