"""Apply audit findings: standardize source spellings and correct mistyped tasks and statuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.bloom import (
    bloom_filter_rows,
    split_by_bloom_filter,
    sparse_left_join,
)
from cutover.functions.joins import splittable_join, union_all
from cutover.functions.text import (
    join_list_cell,
    split_list_cell,
    strip,
    explode_list_cell,
)
from cutover.operators.catalog_audit import find_source_spelling_variants
from cutover.operators.log_audit import suggested_status, find_unknown_task_updates
from cutover.plans.plan import Plan, generate_tasks, task_id
from cutover.plans.progress import Progress
from cutover.plans.updates import POSITION_COLUMNS, get_last_reports
from cutover.session import run_concurrently
from cutover.storage.outputs import Output
from cutover.storage.scratch import COMPACT_CODEC, as_table, materialize
from cutover.vocabulary import SOURCE

_UPDATE_COLUMNS = ("task", "status", *POSITION_COLUMNS)


def repair_inputs(progress: Progress, output: Output) -> DataFrame:
    """Write repaired copies of the catalog and log, and return each task's old and new status.

    Sources are renamed to their most frequent spelling, and their updates are remapped to match.
    Any other unknown task is mapped to the single task that differs from it only in spelling, or
    else quarantined. The ``corrections`` table records every change; ``n_repaired`` counts the
    corrected updates per task.
    """
    plan, updates = progress.plan, progress.updates
    sources = plan.owners_of_type(SOURCE).selectExpr(
        "worked_on AS source", "n_links AS n_products"
    )
    variants = find_source_spelling_variants(plan.catalog, sources).select(
        "source", "preferred"
    )
    spelling_fixes = materialize(variants.filter(F.col("source") != F.col("preferred")))
    catalog = output.write(
        "product_catalog", _apply_spelling_fixes(plan.catalog, spelling_fixes)
    )
    repaired_plan = Plan(catalog, plan.template).materialized

    task_renames = _build_task_renames(repaired_plan, progress.reported, spelling_fixes)
    rows = updates.select(*_UPDATE_COLUMNS, F.struct("*").alias("row"))
    rows = sparse_left_join(
        rows, task_renames.withColumn("is_unknown", F.lit(True)), ["task"]
    )
    rows = rows.withColumn("new_status", suggested_status())
    repaired_row = F.col("row")
    # Find all rows to correct or quarantine in a single pass over the log.
    is_invalid = F.isnull("task") | F.col("is_unknown") | F.isnotnull("new_status")
    invalid_rows = materialize(rows.filter(is_invalid))
    correctable_rows = invalid_rows.filter(
        F.isnotnull("new_task") | F.isnotnull("new_status")
    )
    corrections = [
        splittable_join(plan.links, spelling_fixes, ["source"]).select(
            *_correction_columns("source_systems", "source", "preferred"), "id_product"
        )
    ]
    for field in ("task", "status"):
        repaired_row = repaired_row.withField(field, F.coalesce(f"new_{field}", field))
        field_changes = correctable_rows.filter(F.isnotnull(f"new_{field}"))
        corrections.append(
            field_changes.select(
                *_correction_columns(field, field, f"new_{field}"), *POSITION_COLUMNS
            )
        )
    repaired_log, corrections = output.write_all(
        status_updates=rows.select(repaired_row.alias("row")).select("row.*"),
        corrections=union_all(corrections).distinct(),
    )

    # Rows at the same position are one update, even if they conflict and only some were corrected.
    candidate_rows = materialize(
        bloom_filter_rows(
            repaired_log.select(*_UPDATE_COLUMNS), correctable_rows, POSITION_COLUMNS
        )
    )
    repaired = Progress(
        repaired_plan,
        repaired_log,
        _get_latest_statuses(candidate_rows, correctable_rows, progress.reported),
    )
    affected_rows = splittable_join(
        candidate_rows, correctable_rows, POSITION_COLUMNS, "semi"
    )
    repair_counts = (
        affected_rows.select(F.col("task").alias("id_task"), *POSITION_COLUMNS)
        .distinct()
        .groupBy("id_task")
    )
    recheck_progress = Progress(
        repaired_plan,
        invalid_rows.select(repaired_row.alias("row")).select("row.*"),
        lazy=True,
    )
    repair_counts, _ = run_concurrently(
        plan.spark,
        lambda: materialize(repair_counts.agg(F.count("*").alias("n_repaired"))),
        lambda: output.quarantine("updates", recheck_progress.unknown_updates()),
    )
    return (
        repaired.tasks.select(
            "id_task", "worked_on", F.col("status").alias("new_status")
        )
        .join(
            progress.tasks.select("id_task", F.col("status").alias("old_status")),
            "id_task",
        )
        .join(repair_counts, "id_task", "left")
        .select("id_task", "worked_on", "old_status", "new_status", "n_repaired")
        .fillna({"n_repaired": 0})
    )


def _get_latest_statuses(
    candidate_rows: DataFrame, correctable_rows: DataFrame, previous_latest: DataFrame
) -> DataFrame:
    """Return the latest status of each task in the repaired log.

    Each comes either from a row of ``previous_latest`` that is not in ``correctable_rows``, or
    from ``candidate_rows``, which includes all rows of the repaired log at the corrected positions.
    """
    task_ids = correctable_rows.select("task").union(candidate_rows.select("task"))
    maybe_affected, unaffected = split_by_bloom_filter(
        previous_latest, task_ids.toDF("id_task"), ["id_task"]
    )
    unchanged_rows = _to_update_log(maybe_affected).subtract(
        correctable_rows.select(*_UPDATE_COLUMNS)
    )
    recomputed = get_last_reports(unchanged_rows.unionByName(candidate_rows))
    return unaffected.unionByName(as_table(recomputed, "reported", COMPACT_CODEC))


def _to_update_log(latest_statuses: DataFrame) -> DataFrame:
    """Convert the latest statuses to the update log schema, with one update per task."""
    return latest_statuses.select("id_task", "reported", *POSITION_COLUMNS).toDF(
        *_UPDATE_COLUMNS
    )


def _correction_columns(field: str, old_col: str, new_col: str) -> list[Column]:
    values = [F.col(old_col).alias("old_value"), F.col(new_col).alias("new_value")]
    return [F.lit(field).alias("field"), *values]


def _apply_spelling_fixes(catalog: DataFrame, spelling_fixes: DataFrame) -> DataFrame:
    """Rewrite each affected source list once, preserving its order, duplicates and whitespace."""
    list_key = F.md5("source_systems").alias("list")
    exploded = explode_list_cell(
        catalog.selectExpr("source_systems", "source_systems AS source"), "source"
    )
    candidate_lists = (
        bloom_filter_rows(exploded, spelling_fixes, ["source"])
        .select("source_systems")
        .distinct()
    )
    candidate_lists = candidate_lists.withColumn("list", list_key)
    items = candidate_lists.select(
        "list", F.posexplode(split_list_cell("source_systems")).alias("place", "piece")
    )
    fixed_item = F.coalesce(
        F.replace("piece", F.col("source"), F.col("preferred")), "piece"
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct("place", fixed_item.alias("piece")))
    )
    rewritten_lists = (
        splittable_join(
            items.withColumn("source", strip("piece")),
            spelling_fixes,
            ["source"],
            "left",
        )
        .groupBy("list")
        .agg(
            F.when(
                F.count("preferred") > 0, join_list_cell(sorted_items["piece"])
            ).alias("rewritten")
        )
        .dropna()
    )
    keyed_catalog = catalog.select(list_key, F.struct("*").alias("row"))
    repaired_row = F.col("row").withField(
        "source_systems", F.coalesce("rewritten", "row.source_systems")
    )
    joined = sparse_left_join(keyed_catalog, rewritten_lists, ["list"])
    return joined.select(repaired_row.alias("row")).select("row.*")


def _build_task_renames(
    repaired_plan: Plan, latest_statuses: DataFrame, spelling_fixes: DataFrame
) -> DataFrame:
    """Return ``(task, new_task)`` for the task ids missing from the repaired plan.

    ``new_task`` is null if there is no replacement. A rename to the preferred source takes
    precedence over a suggestion. Suggestions depend only on the id, so ``latest_statuses`` yields
    the same ones as the full log.
    """
    owners = spelling_fixes.withColumns(
        {"type_task": F.lit(SOURCE), "worked_on": F.col("source")}
    )
    tasks = generate_tasks(repaired_plan.template, owners)
    remapped_tasks = tasks.select("id_task", task_id("preferred", "step"), F.lit(1))
    unknown_tasks = find_unknown_task_updates(
        repaired_plan, _to_update_log(latest_statuses), named=latest_statuses
    )
    suggestion = F.when(F.col("n_candidates") == 1, F.col("suggestion"))
    candidates = remapped_tasks.union(
        unknown_tasks.select("task", suggestion, F.lit(2))
    ).toDF("task", "to", "rank")
    return candidates.groupBy("task").agg(F.min_by("to", "rank").alias("new_task"))
