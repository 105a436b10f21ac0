"""Test the n-gram Jaccard similarity join against an all-pairs comparison."""

import random

import pytest

from cutover.llm import jaccard, queries
from cutover.llm.jaccard import drop_near_duplicates, jaccard_join
from cutover.llm.ngram_sets import Banding
from tests.llm.corpus import (
    brute_force_clusters,
    create_documents_df,
    generate_text,
    run_sql_statement,
    words_of,
)
from tests.support import assert_tables_equal, sort_rows, tuples


def ngram_set(text: str | None) -> set[tuple]:
    words = words_of(text and text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def is_link(left: set, right: set) -> bool:
    return 5 * len(left & right) >= 4 * len(left | right)


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    base_words, long_doc_words, sliding_window_words = (
        generate_text(*args).split() for args in ((1, 150), (2, 30_000), (3, 400))
    )

    def replace_random_words(words: list[str], n_edits: int) -> str:
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return " ".join(
            f"{rng.random()}" if i in edit_positions else w for i, w in enumerate(words)
        )

    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(replace_random_words(base_words, rng.randrange(5)) for _ in range(90)),
        *(" ".join(sliding_window_words[i : i + 100]) for i in range(0, 300, 8)),
        *(replace_random_words(long_doc_words, n_edits) for n_edits in (0, 300, 1_500)),
        # The slices share 80 and 79 of the full text's 100 n-grams: at and just below the threshold.
        *(
            " ".join(part)
            for part in (unique_words, unique_words[:84], unique_words[21:])
        ),
        *(generate_text(seed, 40) for seed in range(10, 40)),
        *(None, None, "", " \n", "one", "ONE ", "one two", "two one"),
        *("é\tb c d e f", "É b c d e f"),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        rows[-1],
        (None, texts[0]),
        (None, "no id"),
        (rows[5][0], "same id"),
    ]


@pytest.mark.parametrize("block_docs", [jaccard.BLOCK_DOCS, 16, 5])
def test_links_and_clusters_match_brute_force(spark, monkeypatch, block_docs):
    monkeypatch.setattr(jaccard, "BLOCK_DOCS", block_docs)
    rows = make_edge_case_rows()
    actual = tuples(
        jaccard_join(create_documents_df(spark, rows)), "doc_id", "n_links", "class_id"
    )
    ngram_sets = [(doc_id, ngram_set(text)) for doc_id, text in rows]
    assert actual == sort_rows(brute_force_clusters(ngram_sets, is_link))


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    def spy_seats(*args):
        assignments_df = original_seats(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    n_docs = 20_000
    assignment_counts = []
    original_seats = jaccard._seats
    words = generate_text(0, 120).split()
    monkeypatch.setattr(jaccard, "_seats", spy_seats)
    texts = [
        " ".join([*words[: i % 120], f"{i}", *words[i % 120 + 1 :]])
        for i in range(n_docs)
    ]
    result_df = jaccard_join(
        create_documents_df(spark, enumerate([*texts, " ".join(words[:80])]))
    )
    assert tuples(result_df.groupBy("class_id", "n_links").count()) == [
        (0, n_docs - 1, n_docs),
        (n_docs, 0, 1),
    ]
    assert assignment_counts[0] < 1.1 * n_docs


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (4, ""),
        (5, None),
    ]
    docs_df = create_documents_df(spark, [*rows, (3, "another text under a used id")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert tuples(deduplicated_df, "doc_id", "text", "row_key") == [
        (2, text + " more", "extra"),
        (3, "another text under a used id", "extra"),
        (4, "", "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.99), (0.95, 0.9)]
)
def test_selects_strictest_banding_that_meets_recall(threshold, recall):
    n_bands, n_rows = banding = Banding.for_recall(threshold, recall, 256)
    assert n_bands * n_rows <= 256
    assert (
        banding.recall(threshold)
        >= recall
        > Banding(n_bands - 1, n_rows).recall(threshold)
    )
    assert Banding(256 // (n_rows + 1), n_rows + 1).recall(threshold) < recall


def test_unreachable_recall_raises_error():
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.999, 8)


def test_query_matches_reference_sql(spark, folder_of):
    data_dir = folder_of("sf0.001")
    expected = run_sql_statement("near_duplicate_documents", data_dir)
    assert_tables_equal(queries.near_duplicate_documents(spark, data_dir), expected)
