"""Test sanitisation against a Python reference. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cutover.llm import queries, sanitisation
from cutover.llm.identifiers import IDENTIFIER_PATTERNS, PhraseMatcher, find_mentions
from cutover.llm.sanitisation import (
    SanitisationPolicy,
    compute_disclosures,
    revealing_terms,
    sanitise,
    term_hash,
)
from tests.llm.corpus import create_documents_df, create_df, generate_text
from tests.support import sort_rows, tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_FRAGMENTS = [
    *"a@.-+ (é_0",
    "b.c",
    "1.2",
    "256",
    "007",
    "4111 1111",
    "11111111",
    "+1 555",
    "\U0001f4ca",
]
NAME_FRAGMENTS = [*"aAbéÉσςΣ_.  \n\u00a0\U0001f4ca"]
TOWN_GENERALISATIONS = {
    "zelvik": "Northshire",
    "Northshire": "the north",
    "quorby": "Northshire",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in match if digit.isdigit()]
    if kind == "card":
        doubled = "".join(str(2 * digit) for digit in digits[-2::-2])
        return (
            12 <= len(digits) <= 19
            and sum([*digits[::-2], *map(int, doubled)]) % 10 == 0
        )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_disclosures(
    texts: list[str], policy: SanitisationPolicy
) -> dict[tuple, float]:
    """Compute disclosure scores, assuming no duplicate texts and only email identifiers."""
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    for text in map(str.lower, texts):
        matches = list(re.finditer(r"[^\W_]+", text))
        expanded_terms = [
            {term[0], *policy.generalisations(term[0])} for term in matches
        ]
        contexts = {}
        for _, start, end in base_spans(text):
            indices = [
                i for i, term in enumerate(matches) if start <= term.start() < end
            ]
            window = expanded_terms[
                max(indices[0] - policy.reach, 0) : indices[-1] + policy.reach + 1
            ]
            contexts.setdefault(text[start:end], set()).update(*window)
        entity_counts.update(contexts.keys())
        term_counts.update(set().union(*expanded_terms))
        pair_counts.update(
            (entity, term) for entity, terms in contexts.items() for term in terms
        )
    return {
        (entity, term): math.log(
            n * len(texts) / entity_counts[entity] / term_counts[term]
        )
        / math.log(len(texts) / entity_counts[entity])
        for (entity, term), n in pair_counts.items()
        if n >= policy.min_contexts or policy.min_docs <= n == term_counts[term]
    }


def embed_in_text(seed: int, snippet: str) -> str:
    return f"{generate_text(seed, 40)} {snippet} {generate_text(-seed - 1_000, 40)}"


def make_town_corpus() -> list[str]:
    snippets = ["Ms Vrook (V@mail.test) of Zelvik, 90210"] * 4 + [
        "v@mail.test: Vrook, Zelvik"
    ] * 4
    snippets += ["“VROOK’s” house in Zelvik", *["Quorby 90233"] * 30, *["of Ms"] * 261]
    return [embed_in_text(i, snippet) for i, snippet in enumerate(snippets)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
def test_identifier_spans_match_reference_regexes(texts):
    mentions = find_mentions(pa.array(texts), IDENTIFIER_PATTERNS)
    spans = [
        [mention[:3] for mention in mentions.get(i, [])] for i in range(len(texts))
    ]
    assert spans == list(map(base_spans, texts))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text(NAME_FRAGMENTS, max_size=3).filter(lambda name: name.strip()),
        min_size=1,
    ),
    st.lists(st.none() | st.text(NAME_FRAGMENTS, max_size=40), max_size=5),
)
def test_phrase_matcher_matches_reference_regex(names, texts):
    longest_first = sorted(
        map(str.split, names), key=lambda words: -len(" ".join(words))
    )
    phrases = "|".join(r"\s+".join(map(re.escape, words)) for words in longest_first)
    pattern = re.compile(rf"(?i)(?<!\w)(?:{phrases})(?!\w)")
    texts = [*texts, "\t ".join(["", *names]).swapcase().replace(" ", "  ")]
    mentions = PhraseMatcher("name", names).find(pa.array(texts))
    assert [(i, mention.start, mention.end) for i, mention in mentions] == [
        (i, *match.span())
        for i, text in enumerate(texts)
        for match in pattern.finditer(text or "")
    ]


def test_redacts_names_from_large_protected_list(spark):
    policy = SanitisationPolicy([f"Given{i % 500} Family{i}" for i in range(100_000)])
    snippets = ["GIVEN7\n family507 of Zelvik"] * 2 + [
        "given7 Family507 of Zelvik",
        "of Zelvik",
    ]
    snippets += ["Given7 Family508 of Quorby"] * 60
    docs = create_documents_df(
        spark, [(i, embed_in_text(i, snippet)) for i, snippet in enumerate(snippets)]
    )
    snippets[:4] = ["[PROTECTED] of [REMOVED]"] * 3 + ["of [REMOVED]"]
    expected = [(i, embed_in_text(i, snippet)) for i, snippet in enumerate(snippets)]
    assert tuples(sanitise(docs, policy), "doc_id", "text") == expected


def test_disclosures_match_brute_force(spark):
    rng = random.Random(0)
    policy = SanitisationPolicy(broader=TOWN_GENERALISATIONS, reach=30)
    texts = []
    for i in range(200):
        words = [f"w{i}x{j}" for j in range(120)]
        for person in rng.sample(range(12), rng.randrange(3)):
            identifiers = [
                f"p{person}@x{person}.t",
                f"Name{person}",
                f"10{person}7",
                "zelvik",
                "quorby",
            ]
            for identifier in rng.sample(identifiers, 4):
                words.insert(rng.randrange(120), identifier)
        texts.append(" ".join(words))
    scores = brute_force_disclosures(texts, policy)
    actual = tuples(
        compute_disclosures(create_documents_df(spark, enumerate(texts)), policy),
        "term",
        "disclosure",
    )
    expected = sort_rows(
        (term_hash(term), value) for (_, term), value in scores.items()
    )
    assert len(actual) > 50
    assert actual == [(term, pytest.approx(value)) for term, value in expected]


@pytest.mark.parametrize("max_bytes", [2**20, 0], ids=["shipped", "joined"])
def test_revealing_terms_are_generalised_or_removed_everywhere(spark, max_bytes):
    texts = make_town_corpus()
    docs = create_documents_df(spark, [*enumerate(texts), (300, None)])
    actual = dict(
        tuples(
            sanitise(
                docs, SanitisationPolicy(broader=TOWN_GENERALISATIONS), None, max_bytes
            ),
            "doc_id",
            "text",
        )
    )
    assert actual[0] == embed_in_text(0, "Ms [REMOVED] ([EMAIL]) of Northshire, 902**")
    assert actual[8] == embed_in_text(8, "“[REMOVED]’s” house in Northshire")
    assert [actual[i] for i in range(9, 301)] == [*texts[9:], None]


@pytest.mark.parametrize(
    ("n_sampled", "n_suspects"), [(1_000, 400), (30, 400), (1e-9, 800)]
)
def test_only_frequent_safe_terms_are_pruned_before_join(
    spark, monkeypatch, n_sampled, n_suspects
):
    monkeypatch.setattr(sanitisation, "SAMPLED_TEXTS", n_sampled)
    rows = [(bytes([i]), f"ask Vrook about item{i}") for i in range(200)] + [
        (b"", None)
    ]
    texts = create_df(spark, "key binary, text string", rows)
    revealing_df = create_df(spark, "term bigint", [(term_hash("vrook"),)]).select(
        "term"
    )
    candidates = sanitisation._find_candidate_terms(
        texts.select("key", "text"), revealing_df, SanitisationPolicy()
    )
    counts = Counter(term for (term,) in tuples(candidates, "term"))
    assert (counts.total(), counts[term_hash("vrook")]) == (n_suspects, 200)


def test_sanitises_named_entities_and_terms_learnt_from_reference_corpus(spark):
    snippets = ["takes Zorvax for Blue\nfever"] * 5 + [
        "takes tea for blue feverfew"
    ] * 60
    reference_docs = create_documents_df(
        spark, [(i, embed_in_text(i, snippet)) for i, snippet in enumerate(snippets)]
    )
    # Zorvax is the only antiviral, so generalising to "antiviral" would disclose just as much.
    policy = SanitisationPolicy(
        ["blue fever"], {"zorvax": "antiviral", "antiviral": "remedy", "tea": "remedy"}
    )
    new_docs = create_documents_df(
        spark, [(1, "Zorvax, for BLUE FEVER and not for blue feverfew")]
    )
    row = sanitise(new_docs, policy, revealing_terms(reference_docs, policy)).first()
    assert row.text == "remedy, for [PROTECTED] and not for blue feverfew"
    assert row.spans == [
        ("generalised", 0, 6, "remedy"),
        ("protected", 12, 22, "[PROTECTED]"),
    ]


def test_generalisations_terminate_on_cycles():
    policy = SanitisationPolicy(
        broader={"a": "b", "b": "c", "c": "b", "112": "emergency"}
    )
    chains = list(map(policy.generalisations, ["a", "112", "113", "7", "z"]))
    assert chains == [["b", "c"], ["emergency"], ["11*", "1**"], [], []]


def test_near_duplicates_do_not_cause_false_positive_redactions(spark):
    rng = random.Random(0)
    notice = embed_in_text(0, "Vrook v@mail.test").split()
    near_duplicates = [
        " ".join(word if rng.random() > 0.02 else f"typo{i}" for word in notice)
        for i in range(400)
    ]
    clean = [embed_in_text(i, word) for i, word in enumerate(notice[:40] * 3, 1)]
    actual = tuples(
        sanitise(create_documents_df(spark, enumerate(clean + near_duplicates))),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual[: len(clean)]] == clean
    assert not [text for _, text in actual if "mail.test" in text]


def test_sanitise_handles_edge_cases(spark):
    many_emails = " ".join(f"user{i}@mail.test" for i in range(3_000))
    repeated_chars = "a" * 300_000 + " " + "7" * 300_000
    cases = {
        None: None,
        "": "",
        " ?! ": " ?! ",
        "\U0001f4ca İ 010.0.0.255, 1.2.3.256": "\U0001f4ca İ [IP], 1.2.3.256",
        "+4222222222222@x.test and 4111-1111-1111-1111": "[EMAIL] and [CARD]",
        "+1 (017) 555-7713, 4111 1111 1111 1112": "[PHONE], 4111 1111 1111 1112",
        f"{repeated_chars}.1.1.1 b@c.test": f"{repeated_chars}.1.1.1 [EMAIL]",
        many_emails: " ".join(["[EMAIL]"] * 3_000),
    }
    rows = [*enumerate(cases), *((None, text) for text in list(cases)[:3] * 2)]
    docs = create_documents_df(spark, rows)
    result = sanitise(docs.withColumn("spans", docs["text"]))
    assert result.columns == [*docs.columns, "spans"]
    expected = sort_rows((doc_id, cases[text], "extra") for doc_id, text in rows)
    assert tuples(result, "doc_id", "text", "row") == expected
    assert sanitise(create_documents_df(spark, [])).isEmpty()


def test_removes_term_unique_to_duplicates_unless_all_texts_mention_entity(spark):
    duplicates = [(1, "ask Vrook: v@mail.test")] * 2
    assert (
        tuples(sanitise(create_documents_df(spark, duplicates)), "text")
        == [("ask Vrook: [EMAIL]",)] * 2
    )
    result = sanitise(create_documents_df(spark, [*duplicates, (2, "ask")]))
    assert tuples(result, "text") == [("ask",), *[("ask [REMOVED]: [EMAIL]",)] * 2]


def test_query_preserves_base_spans_on_sample_dataset(spark, folder_of):
    data_dir = folder_of("sf0.01")
    texts = dict(
        tuples(pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text")
    )
    results = queries.personal_data_spans(spark, data_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(texts)
    for row in results:
        expected = base_spans(texts[row.doc_id])
        serialised = [":".join(map(str, span)) for span in expected]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialised).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith((*PATTERNS,))
        ] == serialised
        assert bool(row.spans) == bool(expected)
