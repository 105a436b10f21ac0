"""Test budgets against hand-computed values and sampling against a per-leaf sort."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cutover.llm import mixing
from cutover.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix
from tests.llm.corpus import create_documents_df, create_df, words_of
from tests.support import sort_rows, tuples

TOKEN_COUNT_SCHEMA = "path array<string>, n_tokens bigint"
AVAILABLE_TOKENS = {
    ("books", "en", "a"): 100,
    ("books", "en", "b"): 400,
    ("books", "de", "c"): 600,
    ("web", "en", "d"): 9_000,
    ("spam", "en", "e"): 5_000,
}
RECIPE = MixtureConfig({"domain": {"spam": 0}, "lang": {"en": 3}, "source": {}})


@pytest.mark.parametrize(
    ("n_tokens", "max_epochs", "expected"),
    [
        # No shortfall: the weights multiply down the tree.
        (400, 1, [75, 75, 50, 200, 0]),
        # Source a is 125 tokens short, which its sibling covers; German and web are unaffected.
        (1_200, 1, [100, 350, 150, 600, 0]),
        # English books are 250 tokens short, which German books cover.
        (2_000, 1, [100, 400, 500, 1_000, 0]),
        # The shortfall moves to web only once all books are exhausted for both epochs.
        (10_001, 2, [200, 800, 1_200, 7_801, 0]),
        (10**15, 1, [100, 400, 600, 9_000, 0]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_first(
    spark, n_tokens, max_epochs, expected
):
    config = replace(RECIPE, n_tokens=n_tokens, max_epochs=max_epochs)
    budgets = allocate_leaf_budgets(
        create_df(spark, TOKEN_COUNT_SCHEMA, AVAILABLE_TOKENS.items()), config
    ).collect()
    assert {tuple(row.path): row.budget for row in budgets} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


def test_window_input_stays_small_for_high_cardinality_sources(spark, monkeypatch):
    def record_row_count(groups_df):
        row_counts.append(groups_df.count())
        return original_allocate(groups_df)

    row_counts = []
    original_allocate = mixing._shared_out
    monkeypatch.setattr(mixing, "_shared_out", record_row_count)
    supply = {f"host{i}": 1 + i % 40 for i in range(30_000)}
    weights = {"host39": 3.0, "host38": 0.5}
    # At 10.3 tokens per unit weight, 25% of hosts are exhausted and the rest get fractional shares.
    exact = {host: min(n, 10.3 * weights.get(host, 1)) for host, n in supply.items()}
    config = MixtureConfig({"source": weights}, n_tokens=round(sum(exact.values())))
    counts_df = create_df(
        spark, TOKEN_COUNT_SCHEMA, (([host], n) for host, n in supply.items())
    )
    budgets = dict(
        tuples(
            allocate_leaf_budgets(counts_df, config).select(F.col("path")[0], "budget")
        )
    )
    assert sum(budgets.values()) == config.n_tokens
    assert all(abs(budgets[host] - exact[host]) < 1 for host in supply)
    assert row_counts == [42]


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark):
    rng = random.Random(0)
    paths = [("en", "hot")] * 4 + [("de", None)]
    rows = [(i, "word " * rng.randrange(40), *rng.choice(paths)) for i in range(600)]
    rows += [
        rows[0],
        rows[0],
        (None, "no id", "en", "hot"),
        (None, "none either", "en", "hot"),
    ]
    rows += [
        (700, None, "en", "hot"),
        (701, "long " * 50_000, None, "x"),
        (702, "", "fr", "void"),
    ]
    config = MixtureConfig(
        {"lang": {"en": 2, "de": 2}, "source": {}}, 12_000, max_epochs=3, seed=7
    )
    docs = create_documents_df(spark, rows)

    sort_keys = F.array(
        *(F.xxhash64(F.lit(7), F.lit(epoch), "doc_id") for epoch in range(3))
    )
    leaves = defaultdict(list)
    for row in docs.select(
        "doc_id", "text", "lang", "source", sort_keys.alias("draws")
    ).collect():
        leaves[row.lang, row.source].append(
            (row.draws, row.doc_id, len(words_of(row.text)))
        )
    token_counts = [
        (path, size) for path, members in leaves.items() for *_, size in members
    ]
    budgets = allocate_leaf_budgets(
        create_df(spark, TOKEN_COUNT_SCHEMA, token_counts), config
    ).collect()
    expected = []
    for leaf in budgets:
        members = leaves[tuple(leaf.path)]
        for epoch in range(3):
            for keys, doc_id, _ in members:
                offset = sum(
                    size for other, _, size in members if other[epoch] < keys[epoch]
                )
                if epoch * leaf.supply + offset < leaf.budget:
                    expected.append((doc_id, epoch))

    mixed = mix(docs, replace(config, round_up=True))
    assert sum(leaf.budget for leaf in budgets) == 12_000
    assert {epoch for _, epoch in expected} >= {0, 1}
    assert mixed.columns == docs.columns
    assert tuples(mixed, "doc_id", "epoch") == sort_rows(expected)


def test_many_small_sources_meet_budget_regardless_of_partitioning(spark):
    size = 20 + F.pmod(F.hash("id"), F.lit(400))
    is_small = F.col("id") < 60_000
    docs = spark.range(80_000).select(
        F.col("id").alias("doc_id"),
        F.when(is_small, "web").otherwise("books").alias("domain"),
        F.when(is_small, F.col("id") % 30_000)
        .otherwise(F.col("id") % 3)
        .alias("source"),
        size.alias("size"),
    )
    config = MixtureConfig({"domain": {"web": 3}, "source": {}}, n_tokens=1_600_000)
    samples = [mix(docs.repartition(n), config, F.col("size")) for n in (1, 7)]
    tokens = dict(tuples(samples[0].groupBy("domain").sum("size")))
    assert tokens == pytest.approx({"web": 1_200_000, "books": 400_000}, rel=0.005)
    assert tuples(samples[0]) == tuples(samples[1])


def test_sampling_matches_python_reference(spark):
    rng = random.Random(1)
    rows = [
        (i, "w " * rng.randint(20, 60), "ab"[i % 2], str(i % 40)) for i in range(200)
    ]
    docs = create_documents_df(spark, rows)
    budgets = {"a": 75, "b": 25}
    sort_key = F.xxhash64(F.lit(0), F.lit(0), "doc_id")
    leaves = defaultdict(list)
    expected = []
    boundary_docs = []
    hashed_df = docs.withColumn("lot", F.xxhash64(F.lit(0), F.array("lang", "source")))
    for row in hashed_df.orderBy(sort_key).collect():
        leaves[row.lang, row.lot].append((row.doc_id, len(words_of(row.text))))
    for (lang, leaf_hash), members in leaves.items():
        remaining = budgets[lang]
        while members[0][1] < remaining:
            expected.append(members[0][0])
            remaining -= members.pop(0)[1]
        boundary_docs.append((lang, members[0][1], leaf_hash, remaining, members[0][0]))
    carry = 0
    for _, size, _, remaining, doc_id in sorted(boundary_docs, reverse=True):
        carry += remaining
        if 2 * carry >= size:
            expected.append(doc_id)
            carry -= size
    mixed = mix(docs, MixtureConfig({"lang": {"a": 3}, "source": {}}, n_tokens=2_000))
    assert [doc_id for (doc_id,) in tuples(mixed, "doc_id")] == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix(create_documents_df(spark, []), MixtureConfig({"source": {}})).collect()
        == []
    )


@pytest.mark.parametrize(
    "faulty", [{"weights": {}}, {"max_epochs": 0}, {"share": float("nan")}]
)
def test_rejects_invalid_config(faulty):
    with pytest.raises(ValueError):
        replace(RECIPE, **faulty)
