"""Test the secret scanner against a Python reference. All credentials are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cutover.llm import queries
from cutover.llm.secret_scan import ENTROPY_RULES, max_window_entropy, scan_secrets
from tests.llm.corpus import create_documents_df, get_physical_plan, generate_text
from tests.support import tuples

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def form_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_chars) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secret_spans(spark, texts: list, **settings) -> list[list[tuple]]:
    rows = (
        scan_secrets(create_documents_df(spark, enumerate(texts)), **settings)
        .orderBy("doc_id")
        .collect()
    )
    return [[secret[:3] for secret in row.secrets] for row in rows]


def test_pattern_spans_use_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = "token Secret API_KEY apikey paſſwd toKen = : \" ' AKIA ABCDEFG 01234567".split()
    fragments += [
        "abcdef",
        "-",
        " ",
        " ",
        "\n",
        "\N{BAR CHART}",
        "é",
        "password=",
        "token: ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [None, "", "token=secret: abcdefghijklm", "0" * 16, "0" * 15, texts[0]]
    texts += ["\N{BAR CHART} 0123456789abcdef " * 5_000]
    expected = list(map(form_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(SECRET_PATTERNS)
    assert find_secret_spans(spark, texts, classes=()) == expected


def test_max_window_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcde", [9, 3, 1, 1, 1], k=n)) for n in [*range(60), 3_000]
    ]
    docs_df = create_documents_df(spark, enumerate(texts))
    entropy_df = docs_df.select("doc_id", max_window_entropy(F.col("text"), "abcde", 8))
    for text, (_, actual) in zip(
        texts, tuples(entropy_df.toDF("doc_id", "peak")), strict=True
    ):
        expected = max(
            (entropy(text[i : i + 8]) for i in range(len(text) - 7)), default=None
        )
        assert actual == (
            None if expected is None else pytest.approx(expected, abs=1e-8)
        )


@pytest.mark.parametrize("window", [7, 24, 32])
def test_character_counts_do_not_overflow_into_adjacent_counters(spark, window):
    rng = random.Random(3)
    alphabet = ENTROPY_RULES[-1].alphabet
    texts = [
        char * 40 + "".join(rng.choices(alphabet + char * 60, k=50))
        for char in alphabet
    ]
    entropy_col = max_window_entropy(F.col("text"), alphabet, window).alias("peak")
    rows = tuples(
        create_documents_df(spark, enumerate(texts)).select("doc_id", entropy_col)
    )
    for text, (_, actual) in zip(texts, rows, strict=True):
        windows = (text[i : i + window] for i in range(len(text) - window + 1))
        assert actual == pytest.approx(max(map(entropy, windows)), abs=1e-8)


def test_detects_random_keys_and_ignores_benign_text(spark):
    rng = random.Random(2)
    keys = [
        (rule.kind, "".join(rng.choices(rule.alphabet, k=48)))
        for rule in ENTROPY_RULES * 25
    ]
    benign_texts = [
        generate_text(0, 3_000),
        "internationalization_configuration_settings AbstractSingletonProxyFactoryBean2Impl",
        "src/main/java/org/project/service/v2/UserService 1111111111222222222233333333334A",
        "aB3" * 2_000,
    ]
    actual = find_secret_spans(
        spark, [*(f"é key {key}." for _, key in keys), *benign_texts], forms=()
    )
    assert all((kind, 6, 54) in spans for (kind, _), spans in zip(keys, actual))
    assert actual[len(keys) :] == [[]] * len(benign_texts)


def test_allowlist_suppresses_only_entropy_findings(spark):
    key = "q7Zp2LmX9vKc4RtY8wBn3HdJ6sFg5VaE"
    texts = [f"sha256-{key}", f"{key}EXAMPLE", f"token={key}EXAMPLE", key]
    kinds = [[kind for kind, *_ in spans] for spans in find_secret_spans(spark, texts)]
    assert kinds == [[], [], ["assign"], ["entropy_base64"]]
    assert list(map(bool, find_secret_spans(spark, texts, allowed=[f"^{key}$"]))) == [
        True
    ] * 3 + [False]


def test_detects_short_key_after_allowlisted_path_segment(spark):
    key = "q7Zp2LmX9vKc4RtY8wBn3H"
    actual = find_secret_spans(
        spark, [key, f"h.io/examples/hook/{key}", f"sha256-aa/{key}"]
    )
    assert actual == [[("entropy_base64", 0, 22)], [("entropy_base64", 13, 41)], []]


def test_entropy_spans_match_python_reference(spark):
    def find_reference_spans(text: str) -> list[tuple]:
        text = re.sub(
            r"[\w+-]*dummy[\w+-]*", lambda match: " " * len(match[0]), text, flags=re.A
        )
        spans = [
            (rule.kind, *match.span())
            for rule in ENTROPY_RULES
            for match in re.finditer(f"[{re.escape(rule.alphabet)}]+", text)
            if all(re.search(pattern, match[0]) for pattern in rule.needs)
            and any(
                entropy(match[0][i : i + rule.window]) >= rule.min_bits
                for i in range(len(match[0]) - rule.window + 1)
            )
        ]
        return sorted(spans, key=lambda span: span[1])

    def generate_fragment() -> str:
        alphabet = rng.choice(ENTROPY_RULES).alphabet[:: rng.choice([1, 1, 3, 9])]
        separator = rng.choice([" ", " é", "/", "/dummy/", "dummy", ""])
        return "".join(rng.choices(alphabet, k=rng.randrange(45))) + separator

    rng = random.Random(4)
    texts = ["".join(generate_fragment() for _ in range(8)) for _ in range(150)]
    expected = list(map(find_reference_spans, texts))
    assert len({kind for spans in expected for kind, _, _ in spans}) == len(
        ENTROPY_RULES
    )
    assert find_secret_spans(spark, texts, forms=(), allowed=["dummy"]) == expected


def test_preserves_rows_and_columns(spark):
    docs_df = create_documents_df(spark, [(None, None), (1, ""), (1, "")])
    assert scan_secrets(docs_df).columns == docs_df.columns
    assert tuples(scan_secrets(docs_df), "doc_id", "secrets") == [
        (None, []),
        (1, []),
        (1, []),
    ]
    assert scan_secrets(create_documents_df(spark, [])).collect() == []


def test_query_counts_and_hashes_pattern_spans_without_udfs_or_shuffles(
    spark, folder_of
):
    data_dir = folder_of("sf0.01")
    scanned_df = queries.secret_spans(spark, data_dir)
    rows_by_doc_id = {row.doc_id: row for row in scanned_df.collect()}
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        spans, row = form_spans(doc["text"]), rows_by_doc_id[doc["doc_id"]]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in SECRET_PATTERNS
        ] == serialized_spans
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scanned_df))
