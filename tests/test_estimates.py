"""Tests for approximations, heuristics and forecasts against exact or observed results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from cutover import Progress, Workspace
from cutover.forecasts import products, slips
from cutover.functions.dates import moment
from cutover.operators import chains, groups
from cutover.plans.updates import get_last_reported_at
from cutover.queries import all_queries
from cutover.queries.statements import has_statement
from tests import datasets
from tests.support import assert_tables_equal, run_sql_statement, tuples

QUERIES = all_queries()
DATASETS = ["odd", "sf0.01"]


@pytest.fixture(scope="module")
def supplied(spark, folder_of) -> Workspace:
    return Workspace(spark, folder_of("sf0.01"))


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_empty_input_returns_no_rows(spark, folder_of, name):
    assert QUERIES[name](spark, folder_of("empty")).collect() == []


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("counted", ["source_reach", "active_tasks"])
def test_distinct_counts_are_within_five_percent(spark, folder_of, dataset, counted):
    approx_rows = tuples(QUERIES[f"approx_{counted}"](spark, folder_of(dataset)))
    exact_rows = tuples(run_sql_statement(f"exact_{counted}", folder_of(dataset)))
    for (key, *estimates), (exact_key, *exact_counts) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert key == exact_key
        assert estimates == pytest.approx(exact_counts, rel=0.05)


@pytest.mark.parametrize("dataset", DATASETS)
def test_lead_time_percentiles_are_within_rank_tolerance(spark, folder_of, dataset):
    lead_times = defaultdict(list)
    for step, seconds in tuples(
        run_sql_statement("exact_lead_times", folder_of(dataset))
    ):
        lead_times[step].append(seconds)
    approx_rows = tuples(QUERIES["approx_lead_times"](spark, folder_of(dataset)))
    assert [row[:2] for row in approx_rows] == [
        (step, len(lead_times[step])) for step in lead_times
    ]
    for step, n, *estimates in approx_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            lo, hi = (
                search(lead_times[step], estimate)
                for search in (bisect_left, bisect_right)
            )
            assert any(
                abs(rank + 1 - quantile * n) <= 0.005 * n + 1 for rank in range(lo, hi)
            )


@pytest.mark.parametrize(("dataset", "max_cut"), [("sf0.01", 0.25), ("odd", 0.875)])
def test_move_batches_are_balanced_with_low_edge_cut(
    spark, folder_of, dataset, max_cut
):
    plan = Workspace(spark, folder_of(dataset)).bare_plan
    rows = groups.assign_move_batches(plan, 8).collect()
    assignments = {(row.type, row.name): row.batch_no for row in rows}

    members = tuples(run_sql_statement("independent_groups", folder_of(dataset)))
    largest_group = max(members, key=lambda member: member[3] + member[4])[2]
    assert sorted(row[:2] for row in rows) == [
        m[:2] for m in members if m[2] == largest_group
    ]
    batch_sizes = Counter(assignments.values())
    assert sorted(batch_sizes) == list(range(1, 9))
    assert max(batch_sizes.values()) - min(batch_sizes.values()) <= 1

    links = [link for link in tuples(plan.links) if ("SOURCE", link[0]) in assignments]
    n_cut = sum(
        assignments["SOURCE", source] != assignments["PRODUCT", product]
        for source, product in links
    )
    assert sum(row.n_cut_links for row in rows) == 2 * n_cut
    # Random assignment to 8 batches would cut 7/8 of the links on average.
    assert n_cut < max_cut * len(links)


@pytest.mark.parametrize("dataset", DATASETS)
def test_slip_model_scores_recent_commitments(spark, folder_of, dataset):
    outcomes = run_sql_statement("commitment_outcomes", folder_of(dataset)).to_pylist()
    predictions = tuples(QUERIES["commitment_slip_model"](spark, folder_of(dataset)))
    expected = sorted(
        (row["id_task"], row["slipped"]) for row in outcomes if row["is_scored"]
    )
    assert [row[:2] for row in predictions] == expected
    assert all(0 < p_slip < 1 for _, _, p_slip in predictions)

    labeled = [
        (slipped, p_slip) for _, slipped, p_slip in predictions if slipped is not None
    ]
    if len(labeled) >= 1_000:
        base_rate = mean(row["slipped"] for row in outcomes if row["is_learned"])
        brier_score = mean((slipped - p_slip) ** 2 for slipped, p_slip in labeled)
        assert brier_score <= 0.9 * mean(
            (slipped - base_rate) ** 2 for slipped, _ in labeled
        )


def test_saved_slip_model_reproduces_scores_without_labels(supplied, output):
    scored_df = slips.predict_slips(supplied.plan, supplied.updates, output).drop(
        "slipped"
    )
    as_of = moment(get_last_reported_at(supplied.updates))
    commitments = supplied.updates.filter(F.col("status") == "committed")
    features_df = slips.build_commitment_features(supplied.plan, commitments, as_of)
    rescored_df = (
        slips.SlipModel.load(output)
        .score(features_df)
        .join(scored_df, "id_task", "semi")
    )
    assert_tables_equal(rescored_df.select(scored_df.columns), scored_df)


def test_forecast_sums_historical_durations(spark, tmp_path):
    def make_update(task: str, status: str, day: int) -> tuple:
        return task, status, day, 0, datetime(2025, 1, 1) + timedelta(day)

    tables = {
        "task_template": [("s", None, "SOURCE", []), ("p", None, "PRODUCT", ["s"])],
        "product_catalog": [("moved", None, None, "A"), ("to go", None, None, "A|B")],
        "status_updates": [
            make_update("A_s", "committed", 0),
            make_update("A_s", "done", 4),
            make_update("moved_p", "committed", 6),
            make_update("moved_p", "done", 9),
        ],
    }
    forecast = QUERIES["product_finish_forecast"](
        spark, datasets.write(tables, tmp_path)
    )
    assert tuples(forecast) == [
        ("moved", 0, 0.0, datetime(2025, 1, 10).date()),
        ("to go", 1, 4.0 + 2.0 + 3.0, datetime(2025, 1, 19).date()),
    ]


def test_finish_date_is_first_completion_after_reopening(spark, tmp_path):
    updates = [
        ("committed", 2),
        ("done", 3),
        ("committed", 4),
        ("done", 9),
        ("done", 10),
    ]
    tables = {
        "task_template": [("p", None, "PRODUCT", [])],
        "product_catalog": [("again", None, None, None)],
        "status_updates": [
            ("again_p", status, month, 0, datetime(2025, month, 1))
            for status, month in updates
        ],
    }
    forecast = QUERIES["product_finish_forecast"](
        spark, datasets.write(tables, tmp_path)
    )
    assert tuples(forecast) == [("again", 0, 0.0, datetime(2025, 9, 1).date())]


def test_step_duration_defaults_to_one_sprint_without_history(spark, folder_of):
    forecast = QUERIES["product_finish_forecast"](spark, folder_of("untouched"))
    assert set(tuples(forecast, "days_left", "finish_date")) == {(5 * 14.0, None)}


def test_forecast_is_null_only_for_products_blocked_by_cycle(spark, folder_of):
    progress = Workspace(spark, folder_of("tangled")).progress
    blocked_ids = tuples(
        chains.find_critical_paths(progress).filter("chain IS NULL"), "id_product"
    )
    forecast = products.product_finish_forecast(progress)
    assert blocked_ids
    assert tuples(forecast.filter("days_left IS NULL"), "id_product") == blocked_ids


# The data is right-censored: only products that finish before the log ends can be scored. A later
# cutoff excludes more slow products, so even an unbiased forecast appears increasingly late.
@pytest.mark.parametrize(("month", "max_days_late"), [(5, 14), (7, 28)])
def test_finish_forecast_beats_median_baseline_on_held_out_months(
    supplied, month, max_days_late
):
    cutoff = datetime(2025, month, 1)
    snapshot = Progress(
        supplied.plan, supplied.updates.filter(F.col("reported_at") < moment(cutoff))
    )
    forecast = products.product_finish_forecast(snapshot).filter("n_open_tasks > 0")
    completions_df = (
        supplied.progress.reported_tasks.filter("type_task = 'PRODUCT'")
        .join(supplied.updates, ["batch_seq", "row_seq"], "left")
        .groupBy(F.col("worked_on").alias("id_product"))
        .agg(
            F.expr("bool_and(reported <=> 'done') AS finished"),
            F.max("reported_at").alias("at"),
        )
        .filter(F.col("finished") & (F.col("at") > moment(cutoff)))
    )
    pairs = tuples(forecast.join(completions_df, "id_product"), "days_left", "at")
    actual_days = [(finished_at - cutoff).days for _, finished_at in pairs]
    mae = mean(
        abs(days_left - days) for (days_left, _), days in zip(pairs, actual_days)
    )
    bias = mean(days_left - days for (days_left, _), days in zip(pairs, actual_days))
    assert len(pairs) > 500
    assert -14 < bias < max_days_late
    assert mae < mean(abs(median(actual_days) - days) for days in actual_days)
