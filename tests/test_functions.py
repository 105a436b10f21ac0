"""Tests for the general-purpose column and DataFrame utilities."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cutover.functions import constants, dates, joins, ordering, text
from cutover.functions.components import connected_components
from cutover.functions.constants import create_literal_df
from tests.support import assert_tables_equal, tuples

NUMBER_TEXTS = {
    12345678.0: "12345678",
    12345.5: "12345.5",
    -30000000.25: "-30000000.25",
    -0.0: "0",
    100.0: "100",
    0.00012: "0.00012",
    1e-7: "0.0000001",
    2.0**62: "4611686018427387904",
    1e20: "100000000000000000000",
    float("nan"): None,
    float("-inf"): None,
    None: None,
}


def evaluate(spark, columns) -> list:
    return list(spark.range(1).select(*columns).first())


def test_format_cell_number(spark):
    columns = [
        text.format_cell_number(F.lit(number).cast("double")) for number in NUMBER_TEXTS
    ]
    assert evaluate(spark, columns) == list(NUMBER_TEXTS.values())


def test_strip_and_normalize_name(spark):
    name = F.lit(f"{text.WHITE_SPACE}É a-b_\N{ZERO WIDTH SPACE}\x1f{text.WHITE_SPACE}")
    assert evaluate(spark, [text.strip(name), text.normalize_name(name)]) == [
        "É a-b_\N{ZERO WIDTH SPACE}\x1f",
        "éab\N{ZERO WIDTH SPACE}\x1f",
    ]


def test_date_functions_ignore_daylight_saving_time(spark):
    before = dates.moment(datetime(2025, 3, 9))
    after = dates.moment(datetime(2025, 3, 10))
    sprint_end = dates.moment(datetime(2025, 1, 5, 23, 59))
    elapsed_seconds = dates.seconds_between(before, after)
    columns = [
        elapsed_seconds,
        dates.week_start(before),
        dates.sprint_start(sprint_end),
    ]
    assert evaluate(spark, columns) == [86_400, date(2025, 3, 3), date(2024, 12, 23)]


@pytest.mark.parametrize("limit", [0, constants.MAX_INLINE_ROWS])
def test_explode_lookup_inline_and_with_join(spark, monkeypatch, limit):
    monkeypatch.setattr(constants, "MAX_INLINE_ROWS", limit)
    df = create_literal_df(spark, [("a",), ("b",), ("c",), (None,)], key="string")
    lookup = {"a": [(1, ["x"]), (None, [])], "b": []}
    exploded_df = constants.explode_lookup(
        df, F.col("key"), lookup, n="int", tags="array<string>"
    )
    assert tuples(exploded_df) == [("a", None, []), ("a", 1, ["x"])]


def test_tiled_join_matches_plain_join(spark):
    left = spark.range(60).select(
        F.least("id", F.lit(20)).alias("key"), F.col("id").alias("a")
    )
    right = left.withColumnRenamed("a", "b")
    key_counts = right.groupBy("key").agg(F.count("*").alias("n_rows"))
    assert_tables_equal(
        joins.tiled_join(left, right, ["key"], key_counts, 3), left.join(right, "key")
    )


def test_broadcast_hint_is_applied_only_within_size_limit(spark, capsys):
    for max_bytes, expect_broadcast in ((10_000, True), (100, False)):
        joins.broadcast_if_small(spark.range(100), max_bytes).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_broadcast


def test_ordering_is_consistent_when_hot_key_spans_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(200).select(
        "id",
        F.when(F.col("id") % 4 > 0, "hot")
        .otherwise(F.hex(F.col("id") % 28))
        .alias("key"),
        F.nullif(F.col("id") % 3, F.lit(0)).alias("value"),
    )
    expected_df = ordering.in_sequence(df, ["key"], ["id"], ["value"])
    assert_tables_equal(
        ordering.in_sliced_sequence(df, ["key"], ["id"], ["value"]), expected_df
    )
    numbered_df = ordering.add_row_number(df, ["key"], ["id"], "row_no")
    assert_tables_equal(numbered_df, expected_df.select(numbered_df.columns))


def test_connected_components_of_chain_star_and_pair(spark):
    chain = [f"chain {number}" for number in random.Random(0).sample(range(100), 100)]
    edges = [*zip(chain, chain[1:]), *(("star", f"star {n}") for n in range(50))]
    graph = create_literal_df(
        spark, [*edges, ("pair", "pair 1")], a="string", b="string"
    )
    vertex_labels = tuples(connected_components(graph))
    assert len(vertex_labels) == 153
    assert len({label for _, label in vertex_labels}) == 3
    assert all(vertex.split()[0] == label.split()[0] for vertex, label in vertex_labels)
