"""Test segment search against brute force, and the toxicity model on held-out texts."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutover.llm import queries, toxicity
from cutover.llm.toxicity import ToxicityConfig, ToxicityModel, find_maximal_segments
from tests.llm.corpus import create_documents_df, create_df, generate_text
from tests.support import tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic words that stand in for real insults.
TOXIC_WORDS = ["zorgul", "kwaxim", "plubbo"]


def brute_force_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    segments = [
        (a, b, sum(scores[a:b]))
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    a, b, total = max(
        segments, key=lambda seg: (seg[2], seg[0] - seg[1]), default=(0, 0, 0)
    )
    if total <= 0:
        return []
    left = brute_force_segments(scores, start, a)
    right = brute_force_segments(scores, b, end)
    return [*left, (a, b, total), *right]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    expected = brute_force_segments(scores, 0, len(scores))
    assert find_maximal_segments(np.array(scores, float)) == expected


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng = random.Random(0)
    rows = [(None, "no id"), (900, None), (901, ""), (902, "no label")]
    labels = []
    for doc_id in range(300):
        words = generate_text(doc_id, 150).split()
        is_toxic = doc_id % 5 == 0
        for _ in range(3 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
        rows.append((doc_id, " ".join(words)))
        labels.append((doc_id, int(is_toxic)))
    labels += [labels[0], (None, 1), (900, 1), (901, 0), (902, None), (999, 1)]
    return ToxicityModel.fit(
        create_documents_df(spark, rows + rows[4:5] * 200),
        create_df(spark, LABEL_SCHEMA, labels),
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "Zorgul, you kwaxim!"
    second = "plubbos and\nZORGUL"
    text = f"\N{BAR CHART} {generate_text(400, 40_000)} {first} {generate_text(401, 40_000)}  {second}"
    (row,) = model.score(create_documents_df(spark, [(1, text)])).collect()
    assert row.score > 0.5
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]


def test_clean_and_empty_texts_score_low(spark, model):
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, "..."),
        (3, generate_text(500, 300)),
        (4, generate_text(0, 150)),
    ]
    scored_rows = tuples(model.score(create_documents_df(spark, rows)))
    assert [row[0] for row in scored_rows] == [None, 1, 1, 2, 3, 4]
    assert all(0 < score < 0.1 and passages == [] for _, score, passages in scored_rows)
    assert model.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.25), ([(1, 0), (2, 0)], 0.125)]
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, labels, expected):
    docs_df = create_documents_df(spark, [(1, "some words"), (2, "zorgul")])
    scored_df = ToxicityModel.fit(
        docs_df, create_df(spark, LABEL_SCHEMA, labels)
    ).score(docs_df)
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 2)


def test_log_odds_match_python_reference_and_terms_are_not_truncated(spark):
    # The two long words differ only in their last letter.
    rng = random.Random(1)
    words = [*TOXIC_WORDS, "x" * 70 + "a", "x" * 70 + "b", "a", "the"]
    weights = [[1, 1, 1, 0, 30, 30, 30], [30, 9, 3, 30, 0, 30, 30]]
    labels = [(i, int(i % 4 == 0)) for i in range(400)]
    rows = [
        (i, " ".join([*rng.choices(words, weights[y], k=6), f"n{i}"]))
        for i, y in labels
    ]
    clean_counts, toxic_counts = counts_by_label = Counter(), Counter()
    for (_, text), (_, label) in zip(rows, labels):
        counts_by_label[label].update(set(text.split()))
    toxic_ratio = toxic_counts.total() / (toxic_counts.total() + clean_counts.total())
    expected = []
    for word, n in (clean_counts + toxic_counts).items():
        class_stats = [
            (toxic_counts[word], toxic_ratio),
            (clean_counts[word], 1 - toxic_ratio),
        ]
        if (
            2
            * sum(
                k * math.log(k / (n * base_rate)) for k, base_rate in class_stats if k
            )
            >= 15
        ):
            expected.append(
                math.log(
                    (toxic_counts[word] / toxic_ratio + 1)
                    / (clean_counts[word] / (1 - toxic_ratio) + 1)
                )
            )

    training_dfs = create_documents_df(spark, rows), create_df(
        spark, LABEL_SCHEMA, labels
    )
    terms = tuples(ToxicityModel.fit(*training_dfs).terms, "stem", "score")
    actual = [score for stem, score in terms if stem == 64 and score is not None]
    assert len(actual) >= 4
    assert actual == pytest.approx(sorted(expected))
    with pytest.raises(ValueError, match="max_terms"):
        ToxicityModel.fit(*training_dfs, ToxicityConfig(max_terms=len(terms) - 1))


def test_extreme_value_fit_matches_grid_search_likelihood(spark):
    rng, samples = random.Random(2), []
    for n_words in rng.choices([20, 200, 5_000], k=1_000):
        max_score = (math.log(n_words) - 3 - math.log(rng.expovariate(1))) / 0.7
        samples.append((n_words, max(max_score, 0.0)))
    threshold = np.median([max_score for _, max_score in samples if max_score])

    def log_likelihood(log_rate: float, decay: float) -> float:
        total = 0.0
        for n_words, max_score in samples:
            exceedance_rate = n_words * math.exp(
                log_rate - decay * max(max_score, threshold)
            )
            total += (
                math.log(decay * exceedance_rate) if max_score > threshold else 0
            ) - exceedance_rate
        return total

    rows = [
        (n_words, [(max_score,)] if max_score else []) for n_words, max_score in samples
    ]
    schema = "n_words bigint, segments array<struct<score: double>>"
    fitted_params = toxicity._fit_extreme_value_distribution(
        spark.createDataFrame(rows, schema)
    )
    grid = product(np.linspace(-4, -2, 41), np.linspace(0.5, 0.9, 41))
    assert (
        log_likelihood(*fitted_params)
        > max(log_likelihood(*params) for params in grid) - 0.5
    )
    assert fitted_params == pytest.approx((-3, 0.7), rel=0.15)


def test_logistic_regression_fit_matches_grid_search_likelihood(spark):
    def predict_probability(evidence: float, intercept: float, slope: float) -> float:
        return 1 / (1 + math.exp(-intercept - slope * math.log1p(evidence)))

    def log_likelihood(*params: float) -> float:
        return sum(
            math.log(abs((not is_toxic) - predict_probability(x, *params)))
            for x, is_toxic in rows
        )

    rng = random.Random(3)
    evidence_values = [rng.lognormvariate(1, 2) for _ in range(600)]
    rows = [
        (x, rng.random() < predict_probability(x, -4, 1.5)) for x in evidence_values
    ]
    fitted_params = toxicity._fit_logistic_regression(
        create_df(spark, "evidence double, toxic boolean", rows)
    )
    grid = product(np.linspace(-6, -2, 41), np.linspace(0.5, 2.5, 41))
    assert (
        log_likelihood(*fitted_params)
        > max(log_likelihood(*params) for params in grid) - 0.1
    )


def test_p_values_and_scores_are_derived_from_passage_scores(spark, model):
    texts = [
        f"zorgul kwaxim {generate_text(600 + i, 300 * i)} plubbo zorgul"
        for i in range(1, 6)
    ]
    log_rate, decay = model.extremes
    for row in model.score(
        create_documents_df(spark, list(enumerate(texts)))
    ).collect():
        n_words = len(texts[row.doc_id].split())
        exceedance_rates = [
            n_words * math.exp(log_rate - decay * passage.score)
            for passage in row.passages
        ]
        p_values = [-math.expm1(-rate) for rate in exceedance_rates]
        assert [passage.p_value for passage in row.passages] == pytest.approx(
            p_values, rel=1e-6, abs=0
        )
        assert p_values
        log_odds = model.intercept + model.slope * math.log1p(
            -sum(map(math.log, p_values))
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_downsamples_training_data_to_approximately_max_examples(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(2_000)]
    )
    labels_df = docs_df.selectExpr("doc_id", "0 AS toxic")
    fitted_model = ToxicityModel.fit(
        docs_df, labels_df, ToxicityConfig(max_examples=100)
    )
    n_examples = 0.5 / fitted_model.score(docs_df).first().score - 2
    assert 70 < n_examples < 130


def test_held_out_labels_are_predicted(spark, folder_of):
    data_dir = folder_of("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(tuples(labelled_df, "toxic", "predicted"))
    assert confusion_matrix[1, 0] <= 0.1 * confusion_matrix[1, 1]
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
