"""Test importance resampling against pure-Python and SQL reference implementations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cutover.llm import queries
from cutover.llm.importance import ResamplingConfig, rank_by_importance, resample
from tests.llm.corpus import create_documents_df, generate_text, run_sql_statement
from tests.support import assert_tables_equal, sort_rows, tuples

COLUMNS = ("doc_id", "n_words", "n_features", "weight", "score", "rank")
FOREIGN_SYLLABLES = "zu ka mi ló vo qi".split()


def brute_force_importance(
    rows: list[tuple], target: list[tuple], settings: ResamplingConfig
) -> list[tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        return [
            zlib.crc32(b" ".join(tokens[i : i + n])) % settings.n_buckets
            for n in range(1, settings.max_n + 1)
            for i in range(len(tokens) - n + 1)
        ]

    def compute_log_ratio(bucket: int) -> int:
        numerator = (target_counts[bucket] + 1) * raw_total
        denominator = (raw_counts[bucket] + 1) * target_total
        return math.floor(1000 * math.log(numerator / denominator))

    raw_counts, target_counts = (
        Counter(b for row in corpus for b in hash_ngrams(row[1]))
        for corpus in (rows, target)
    )
    raw_total, target_total = (
        counts.total() + settings.n_buckets for counts in (raw_counts, target_counts)
    )
    scored = []
    for doc_id, text in rows:
        log_ratios = list(map(compute_log_ratio, hash_ngrams(text)))
        hash_key = f"{settings.seed}" if doc_id is None else f"{settings.seed}:{doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        weight = sum(log_ratios) // (len(log_ratios) or 1)
        gumbel_noise = -1000 * math.log(-math.log(uniform))
        scored.append(
            [
                doc_id,
                len(tokenize(text)),
                len(log_ratios),
                weight,
                weight + math.floor(gumbel_noise),
            ]
        )
    eligible = [row for row in scored if row[1] >= settings.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * settings.percent // 100], 1):
        row.append(rank)
    return sort_rows((*row, None)[:6] for row in scored)


@pytest.mark.parametrize("max_n", [1, 3])
def test_edge_cases_match_brute_force(spark, max_n):
    rng = random.Random(max_n)
    fragments = [
        "The",
        "THE",
        "É",
        "é",
        "x1",
        "在庫",
        " ",
        "\n",
        ", ",
        "_",
        "\x00",
        "\x7f",
        "@[",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(40)))) for i in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, "..."),
        (None, generate_text(1, 30)),
        (-5, generate_text(2, 60_000)),
    ]
    rows += [(300, "the x1 the é")] * 60
    target = [(1, "the x1 the é"), (2, None), (3, generate_text(3, 50))]
    settings = ResamplingConfig(max_n, n_buckets=97, min_words=3, percent=30, seed=7)
    ranked_df = rank_by_importance(
        create_documents_df(spark, rows), create_documents_df(spark, target), settings
    )
    assert tuples(ranked_df, *COLUMNS) == brute_force_importance(rows, target, settings)


def test_ties_are_broken_by_smaller_id_and_split_at_cutoff(spark):
    settings = ResamplingConfig(min_words=0, percent=50)
    rows = [(i, None) for i in range(500)]
    rows += [(brute_force_importance(rows, [], settings)[0][0], "")] * 600
    ranked_df = rank_by_importance(
        create_documents_df(spark, rows), create_documents_df(spark, []), settings
    )
    assert tuples(ranked_df, *COLUMNS) == brute_force_importance(rows, [], settings)
    assert ranked_df.select("score").distinct().count() < 500


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    rows = [(i, generate_text(i, 60), "en") for i in range(270)]
    rows += [
        (i, generate_text(i, 60, FOREIGN_SYLLABLES), "xx") for i in range(270, 285)
    ] * 2
    docs_df = create_documents_df(spark, rows)
    sampled_df = resample(
        docs_df,
        create_documents_df(
            spark, [(0, generate_text(999, 40_000, FOREIGN_SYLLABLES))]
        ),
        ResamplingConfig(1),
    )
    assert sampled_df.columns == [*docs_df.columns, "rank"]
    assert tuples(sampled_df, "rank") == [(rank,) for rank in range(1, 31)]
    assert set(tuples(sampled_df, "doc_id", "text", "lang")) <= set(rows)
    assert sampled_df.filter("lang = 'xx'").count() >= 20


def test_empty_input_empty_sample_and_invalid_config(spark):
    empty_df = create_documents_df(spark, [])
    short_doc_df = create_documents_df(spark, [(1, "too short")])
    assert resample(empty_df, short_doc_df).isEmpty()
    assert tuples(
        rank_by_importance(short_doc_df, short_doc_df), "doc_id", "weight", "rank"
    ) == [(1, 0, None)]
    with pytest.raises(ValueError, match="buckets"):
        ResamplingConfig(n_buckets=2**40)


def test_query_matches_reference_sql(spark, folder_of):
    data_dir = folder_of("sf0.001")
    expected = run_sql_statement("importance_ranks", data_dir)
    assert_tables_equal(queries.importance_ranks(spark, data_dir), expected)
