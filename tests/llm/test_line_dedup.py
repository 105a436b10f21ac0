"""Test batch and incremental line deduplication."""

import random

import pytest

from cutover.llm import queries
from cutover.llm.expressions import fingerprint
from cutover.llm.line_dedup import dedup_lines
from cutover.llm.line_index import LineIndex
from cutover.storage import files
from tests.llm.corpus import create_documents_df, get_physical_plan, run_sql_statement
from tests.support import assert_tables_equal, sort_rows, tuples

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def hashes(spark, start: int, end: int, doc_id: int):
    lines_df = spark.range(start, end).selectExpr("id", f"{doc_id}L AS doc_id")
    return lines_df.select(fingerprint("id").alias("line_hash"), "doc_id")


def test_keeps_duplicate_lines_only_in_first_document(spark):
    many_lines = [f"line number {number}" for number in range(40_000)]
    nine_chars = "\N{BAR CHART}" * 9
    ten_chars = "\N{BAR CHART}" * 10
    first_text = (
        f"Shared header\nshort\nshared header\n{nine_chars}\n{ten_chars}\nÉcole normale"
    )
    cases = [
        (2, first_text, first_text, 6, 0),
        (
            5,
            "\t SHARED HEADER \r\nshort\nits own long line\n",
            "short\nits own long line\n",
            4,
            1,
        ),
        (
            7,
            f"{nine_chars}\n{ten_chars}\nécole normale\nÉCOLE Normale",
            f"{nine_chars}\nécole normale",
            4,
            2,
        ),
        (8, "shared header", "", 1, 1),
        (8, "shared header", "", 1, 1),
        (9, "\N{NO-BREAK SPACE}shared header", "\N{NO-BREAK SPACE}shared header", 1, 0),
        (10, "twice under one id", "twice under one id", 1, 0),
        (10, "twice under one id\nshared header", "twice under one id", 2, 1),
        (11, None, None, 1, 0),
        (12, "", "", 1, 0),
        (None, "its own long line\nonly without an id", "only without an id", 2, 1),
        (20, "\n".join(many_lines[::2]), "\n".join(many_lines[::2]), 20_000, 0),
        (21, "\n".join(many_lines), "\n".join(many_lines[1::2]), 40_000, 20_000),
    ]
    docs_df = create_documents_df(spark, [case[:2] for case in cases])
    deduplicated_df = dedup_lines(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "n_dropped"]
    assert tuples(deduplicated_df, *RESULT_COLUMNS) == sort_rows(
        (case[0], *case[2:]) for case in cases
    )


def test_random_documents_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["Some line", "SOME LINE", "é", "É", " ", "\t", "\r", "!"]
    lines = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(900)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(9)))) for i in range(200)]
    first_doc_by_key, expected = {}, []
    for doc_id, text in rows:
        keyed_lines = [
            (line, line.encode().strip().lower().decode()) for line in text.split("\n")
        ]
        retained_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(keyed_lines),
                len(keyed_lines) - len(retained_lines),
            )
        )
    assert (
        tuples(dedup_lines(create_documents_df(spark, rows[::-1])), *RESULT_COLUMNS)
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []


def test_earlier_batch_takes_precedence_and_replay_is_idempotent(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path / "it's an index"), n_buckets=2, fan_in=2)

    def process_batch(*rows: tuple) -> list[tuple]:
        return tuples(
            dedup_lines(create_documents_df(spark, rows), index, n_batches=1),
            "doc_id",
            "text",
        )

    assert process_batch((5, "seen on monday")) == [(5, "seen on monday")]
    assert process_batch((1, "seen on monday\nseen on tuesday")) == [
        (1, "seen on tuesday")
    ]
    replayed = process_batch((5, "seen on monday"), (6, "seen on tuesday"))
    assert replayed == [(5, "seen on monday"), (6, "")]


def test_runs_are_compacted_by_level_and_merged_without_shuffle(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), n_buckets=2, fan_in=2)
    for batch in range(5):
        index.add(hashes(spark, 10 * batch, 10 * batch + 15, batch))
    assert [run[:3] for run in index.runs()] == [(0, 3, 2), (4, 4, 0)]
    assert len(index.superseded()) == 6

    owners_df = index.owners(hashes(spark, 0, 99, 9))
    assert tuples(owners_df.groupBy("doc_id").count()) == [
        (0, 15),
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 10),
    ]
    plan = get_physical_plan(owners_df)
    assert plan.count("SortMergeJoin") == plan.count("Bucketed: true") == 2
    assert plan.count("Exchange") == plan.count("HashAggregate")


def test_uncommitted_run_is_ignored(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise RuntimeError("stopped by the test")

    index = LineIndex(spark, str(tmp_path), n_buckets=2)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="by the test"
    ):
        patch.setattr(files, "create_marker", fail_commit)
        index.add(hashes(spark, 0, 3, 1))
    index.add(hashes(spark, 0, 3, 2))
    assert tuples(index.owners(hashes(spark, 0, 3, 2)), "doc_id") == [(2,)] * 3


def test_query_matches_reference_sql(spark, folder_of):
    data_dir = folder_of("sf0.01")
    expected = run_sql_statement("deduplicated_lines", data_dir)
    assert_tables_equal(queries.deduplicated_lines(spark, data_dir), expected)
