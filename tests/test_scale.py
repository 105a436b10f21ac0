"""Test cluster scalability: skew handling, scan pruning, and JVM-only core queries."""

import pytest
from pyspark.sql import functions as F

from cutover import InputError, Plan, Progress
from cutover.functions.joins import splittable_join
from cutover.operators import history, overlap, rollups
from cutover.plans.prerequisite_lists import tasks_with_prerequisites
from cutover.queries import all_queries
from cutover.session import apply_tuning
from cutover.storage import scratch
from tests.support import assert_tables_equal, run_sql_statement, tuples

# Split partitions at a few kilobytes to simulate a cluster, which splits at hundreds of megabytes.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


def test_skewed_join_with_aggregate_is_split_only_by_splittable_join(
    spark, settings, capsys
):
    settings(CLUSTER_LIKE_SETTINGS)
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("key"), F.md5(F.hex("id"))
    )
    counts = df.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(df.join(counts, "key"), capsys)
    assert "skew=true" in get_executed_plan(
        splittable_join(df, counts, ["key"]), capsys
    )


def test_readiness_uses_skew_join_for_hot_source_key(small, settings, capsys):
    settings(
        {
            **CLUSTER_LIKE_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    catalog = small.spark.range(30_000).selectExpr(
        "sha2(hex(id), 512) AS id_product",
        "'' AS name_product",
        "'' AS status_product",
        "if(id % 3 = 0, 'CRM', 'S' || id) AS source_systems",
    )
    tasks = Progress(Plan(catalog, small.template), small.updates).tasks
    ready_counts = tasks.filter(F.col("status") == "ready").groupBy("step").count()
    assert "skew=true" in get_executed_plan(ready_counts, capsys)
    assert ready_counts.collect() == [("5", 10_000)]


def test_history_matches_sql_when_hot_tasks_are_sliced(odd, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history_df = history.status_history(odd.updates, busy_updates=20)
    assert_tables_equal(history_df, run_sql_statement("status_history", odd.data_dir))
    transitions = history.status_transitions(odd.plan, odd.updates, busy_updates=20)
    assert_tables_equal(
        transitions, run_sql_statement("status_transitions", odd.data_dir)
    )


def test_shared_source_pairs_match_sql_when_source_lists_are_tiled(odd):
    pairs = overlap.shared_source_pairs(odd.plan, tile_rows=2)
    assert_tables_equal(pairs, run_sql_statement("shared_source_pairs", odd.data_dir))


def test_consumer_impact_matches_sql_for_large_source_sets(odd):
    impact_df = rollups.consumer_impact(odd.progress, large_set=2)
    assert_tables_equal(impact_df, run_sql_statement("consumer_impact", odd.data_dir))


@pytest.mark.parametrize("first", [None, 5])
def test_hub_prerequisites_match_sql_when_collected_in_chunks(odd, first):
    tasks = tasks_with_prerequisites(odd.plan.materialized, first, piece_size=2)
    report_rows = tuples(
        run_sql_statement("task_report", odd.data_dir), "id_task", "depends_on"
    )
    assert tuples(tasks, "id_task", "depends_on") == [
        (task, ids.split("|")[:first] if ids else []) for task, ids in report_rows
    ]


@pytest.mark.parametrize(
    "name", ["task_report", "full_graph", "source_downstream", "weekly_burnup"]
)
def test_core_queries_run_in_jvm_and_use_equi_joins(small, capsys, name):
    plan = get_executed_plan(all_queries()[name](small.spark, small.data_dir), capsys)
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plan
    ]


def test_status_log_scan_prunes_columns_and_pushes_down_filters(
    spark, folder_of, capsys
):
    all_queries()["latest_status"](spark, folder_of("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert "struct<task:string,status:string,batch_seq:bigint,row_seq:bigint>" in plan
    assert "PushedFilters: [IsNotNull(task)]" in plan


def test_tuning_does_not_override_explicit_session_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    apply_tuning(session)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )
    assert session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "3"


def test_cluster_requires_shared_checkpoint_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.never.set")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(InputError, match="all executors share"):
        scratch.shared_folder(spark)
