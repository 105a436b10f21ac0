"""Test that each pipeline stage's results propagate to the next stage's input."""

import pytest

import corpus_pipeline
from cutover.functions.joins import hint_if_small
from cutover.storage.scratch import as_table
from tests.llm.corpus import create_documents_df, get_physical_plan, generate_text
from tests.support import tuples


@pytest.fixture(params=[True, False], ids=["by broadcast", "by shuffle"])
def may_broadcast(request, monkeypatch, settings) -> bool:
    """Toggle broadcast joins: output must match when filter results are too large to broadcast."""
    if not request.param:
        monkeypatch.setattr(hint_if_small, "__defaults__", (-1,))
        threshold_keys = (
            "autoBroadcastJoinThreshold",
            "adaptive.autoBroadcastJoinThreshold",
        )
        settings({f"spark.sql.{key}": "-1" for key in threshold_keys})
    return request.param


def test_stage_outputs_propagate_downstream(spark, may_broadcast):
    banner = "Subscribe to our newsletter today"
    rows = [
        (i, f"{generate_text(i, 200)}\n{banner}", "en", f"src{i % 3}")
        for i in range(60)
    ]
    rows += [
        (100, "too short", "en", "src0"),
        (101, generate_text(101, 200).replace(" ", " | "), "en", "src0"),
        (102, None, None, None),
        (103, generate_text(7, 200) + " nearly", "en", "src1"),
        (104, generate_text(104, 200), None, None),
        (None, generate_text(105, 200), "en", "src2"),
        rows[3],
    ]
    input_df = docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        result = stage(spark, docs, "")
        assert may_broadcast or "Broadcast" not in get_physical_plan(result)
        outputs[name] = docs = as_table(result, name)
    ids = {
        name: [row[0] for row in tuples(df, "doc_id")] for name, df in outputs.items()
    }

    assert (
        ids["quality_rules"]
        == [None, *sorted([*range(60), 3]), 103, 104]
        == ids["line_dedup"]
    )
    texts = tuples(outputs["line_dedup"], "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, text, _ in texts if banner in text] == [0]
    assert all(len(text) == n_chars for _, text, n_chars in texts)
    assert ids["near_duplicates"] == [None, *range(60), 104]
    assert set(ids["mixing"]) < set(ids["near_duplicates"])
    assert 0.8 * 62 - 1 <= len(set(ids["mixing"])) == len(ids["mixing"]) <= 0.8 * 62 + 1
    assert set(ids["packing"]) == set(ids["mixing"])


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [None, 3, 4, 4]),
        ("line_dedup", [None, None, 1, 2, 3, 4, 4]),
        ("near_duplicates", [None, 1, 3, 4]),
        ("mixing", [None, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_cases(spark, name, expected):
    rows = [
        (None,),
        (1, None),
        (2, ""),
        (3, generate_text(3, 50_000), "en"),
        (None, generate_text(5, 30), "de"),
    ]
    docs = create_documents_df(
        spark, rows + [(4, generate_text(4, 30), None, "src1")] * 2
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert tuples(result, "doc_id", "document") == [
        (doc_id, "extra") for doc_id in expected
    ]


def test_packing_handles_edge_cases(spark):
    rows = [
        (None,),
        (1, None),
        (2, ""),
        (3, generate_text(3, 50_000)),
        (4, "twice"),
        (4, "twice"),
    ]
    first_pieces = corpus_pipeline.packing(
        spark, create_documents_df(spark, rows), ""
    ).filter("start = 0")
    is_single_token = [
        (doc_id, n == 1) for doc_id, n in tuples(first_pieces, "doc_id", "doc_tokens")
    ]
    assert is_single_token == [
        (None, True),
        (1, True),
        (2, True),
        (3, False),
        (4, False),
        (4, False),
    ]


def test_line_dedup_leaves_no_fragments_of_duplicate_documents(spark):
    lines = [line for i in range(12) for line in (generate_text(i, 40), f"a b {i}")]
    rows = [
        (0, "\n".join(lines)),
        (1, "\n".join(lines)),
        (2, "\n".join([lines[0] + " edited", *lines[1:]])),
        (3, f"{lines[2]}\n{'long' * 50}"),
        (4, f"{lines[2]}\n{generate_text(99, 40)}"),
    ]
    cleaned = corpus_pipeline.line_dedup(spark, create_documents_df(spark, rows), "")
    empty_rows = [(i, "") for i in (1, 2, 3)]
    assert tuples(cleaned, "doc_id", "text") == [
        rows[0],
        *empty_rows,
        (4, generate_text(99, 40)),
    ]
    assert corpus_pipeline.mixing(spark, cleaned, "").filter("text = ''").isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def make_stage(name: str, condition: str):
        return name, lambda _, docs, __: calls.append(name) or docs.filter(condition)

    calls = []
    dirs = (str(tmp_path), str(tmp_path / "work"))
    create_documents_df(spark, [(1,), (2,), (3,)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first = make_stage("a", "doc_id > 1")
    failing = make_stage("b", "isnull(raise_error('by the test'))")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first, failing])
    with pytest.raises(Exception, match="by the test"):
        corpus_pipeline.run(spark, *dirs)
    corpus_pipeline.STAGES[1] = make_stage("b", "doc_id < 3")
    assert tuples(corpus_pipeline.run(spark, *dirs), "doc_id") == [(2,)]
    assert calls == ["a", "b", "b"]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
