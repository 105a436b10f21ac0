"""Test quality metrics against a Python reference and thresholds on synthetic and labelled data."""

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cutover.llm import queries
from cutover.llm.quality import (
    SCRIPT_LIMITS,
    QualityRules,
    assess_quality,
    drop_rejected,
    compute_quality_metrics,
)
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text, words_of
from tests.support import sort_rows, tuples

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CYRILLIC_SYLLABLES = "на по ст то ов ен ко ра не ли ро во ка ер ни ол".split()
EDGE_CASE_TEXTS = [
    *(None, "", " \t\n\n", "one", "a a a a a a", "a b c d e a b c d e", "b c d e a"),
    "x\n \n \nx\nx \n\xa0\n\xa0\n#*$%&|<> \N{BAR CHART}\x1c在庫",
    " ".join(f"w{n}" for n in [*range(45), *range(5)]),
    " ".join(f"w{n}" for n in [*range(44), *range(5)]),
    generate_text(0, 60_000) + "\n" + generate_text(0, 300),
]


def compute_expected_counts(text: str | None) -> tuple:
    words = words_of(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_edge_case_counts_match_python_reference(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (5, EDGE_CASE_TEXTS[5])]
    actual = tuples(
        compute_quality_metrics(create_documents_df(spark, rows)),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == sort_rows(
        (doc_id, *compute_expected_counts(text)) for doc_id, text in rows
    )


def test_token_metrics_match_tokenizer_output(spark):
    model = SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    )
    text = "Привет мир и снова привет, the \N{EGYPTIAN HIEROGLYPH A001} the"
    ids = model.encode(text)
    n_collisions = sum(a == b for i, a in enumerate(ids) for b in ids[:i])
    blank, row = (
        compute_quality_metrics(create_documents_df(spark, [(0, " "), (1, text)]))
        .orderBy("doc_id")
        .collect()
    )
    assert (blank.script, blank.piece_chars_per_token, row.script) == (
        "None",
        None,
        "Cyrillic",
    )
    assert row.piece_chars_per_token == len(text.replace(" ", "")) / len(ids)
    assert row.piece_fallback_share == 4 / len(ids)
    n_pairs = math.comb(len(ids), 2)
    assert 2**row.piece_token_entropy == pytest.approx(
        (n_pairs + 1) / (n_collisions + 1)
    )


def test_thresholds_apply_per_language_or_script(spark):
    clean = [(generate_text(seed, 100 + 7 * seed), "en") for seed in range(40)]
    clean += [
        (generate_text(seed, 200, CYRILLIC_SYLLABLES), "ru") for seed in range(20)
    ]
    clean += [
        (generate_text(50, 200), None),
        (generate_text(51, 200), "rare"),
        (generate_text(52, 200, CYRILLIC_SYLLABLES), "en"),
    ]
    clean += [(generate_text(53, 200, "αβγδεζηθ"), "el"), (generate_text(54, 12), "en")]
    # Deliberately corrupted texts, keyed by the metric each should fail.
    junk = {
        "piece_token_entropy": generate_text(60, 200).replace(" ", " | "),
        "piece_chars_per_token": generate_text(61, 200, "qxzjkvQXZJKV0123456789"),
        "byte_fallback_share": generate_text(62, 200, CYRILLIC_SYLLABLES)
        .encode()
        .decode("latin-1"),
    }
    rows = [(i, *row) for i, row in enumerate(clean)]
    rows += [(-i, text, "en") for i, text in enumerate(junk.values(), 1)]
    # Near-duplicates of one junk text outnumber all clean texts but must not skew the thresholds.
    rows += [(-1, f"{junk['piece_token_entropy']} {i // 2}", "en") for i in range(200)]
    rows += [(-9, None, "en")]
    results = {
        row.doc_id: row
        for row in assess_quality(create_documents_df(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(
        range(len(clean))
    )
    assert all(metric in results[-i].outside for i, metric in enumerate(junk, 1))


@pytest.mark.parametrize("n_each", [3, 20, 2_000])
def test_rejects_junk_at_any_frequency_and_keeps_rare_scripts(spark, n_each):
    # Digits and symbols, replacement and block characters, runes, and rare Han characters.
    ranges = [
        range(0x21, 0x40),
        [0xFFFD, 0x2588, 0x2591, 0x2592, 0x2593],
        range(0x16A0, 0x16EB),
    ]
    alphabets = [
        list(map(chr, code_points)) for code_points in (*ranges, range(0x3400, 0x4D00))
    ]
    junk = [
        (-1, generate_text(i, 60, alphabet), "en")
        for alphabet in alphabets
        for i in range(n_each)
    ]
    clean = [(generate_text(seed, 100), "en") for seed in range(20)] + [
        ("ዛሬ ጠዋት ወደ ገበያ ሄጄ ዳቦ እና ወተት ገዛሁ ከዚያም ወደ ቤት ተመለስኩ", "am"),
        (
            "ព្រឹក នេះ ខ្ញុំ បាន ទៅ ផ្សារ ទិញ នំប៉័ង និង ទឹកដោះគោ រួច ត្រឡប់ មក ផ្ទះ",
            "km",
        ),
        ("დღეს დილით ბაზარში წავედი პური და რძე ვიყიდე შემდეგ სახლში დავბრუნდი", None),
        (
            "오늘 아침에 시장에 가서 빵과 우유를 사고 나서 집으로 천천히 돌아왔습니다",
            "ko",
        ),
        ("今天 早上 我 去 市場 買了 麵包 和 牛奶 然後 慢慢 走 回家", "zh"),
        ("आज सुबह मैं बाज़ार गया और रोटी तथा दूध खरीदकर घर लौट आया", "hi"),
        ("Sáng nay tôi đi chợ mua bánh mì và sữa rồi thong thả trở về nhà", "vi"),
        ("ذهبت هذا الصباح إلى السوق واشتريت الخبز والحليب ثم عدت إلى البيت", "ar"),
    ]
    rows = [(i, *row) for i, row in enumerate(clean)]
    assert (
        tuples(
            drop_rejected(create_documents_df(spark, rows + junk)),
            "doc_id",
            "text",
            "lang",
        )
        == rows
    )


def test_filter_decisions_match_python_reference(spark):
    narrow_widths = dict.fromkeys(QualityRules().min_widths, 0.0505)
    rng = random.Random(0)
    rules = QualityRules(min_peers=8, n_sigmas=1.5, min_widths=narrow_widths)
    alphabets = [
        SYLLABLES,
        SYLLABLES,
        [*SYLLABLES, *"qx7"],
        CYRILLIC_SYLLABLES,
        [*CYRILLIC_SYLLABLES, *"ъё"],
        "0123456789",
    ]
    rows = [
        (
            i,
            generate_text(i, rng.randrange(300), rng.choice(alphabets)),
            rng.choice([*"ab", None]),
        )
        for i in range(90)
    ]
    results = assess_quality(create_documents_df(spark, rows), rules).collect()

    def passes_fixed_limits(row) -> bool:
        min_chars, max_fallback = SCRIPT_LIMITS[row.script]
        chars_per_token = min(row.piece_chars_per_token, row.byte_chars_per_token)
        fallback_share = max(row.piece_fallback_share, row.byte_fallback_share)
        return (
            not row.base_failed
            and chars_per_token >= min_chars
            and fallback_share <= max_fallback
        )

    def is_inlier(row, column: str, metric: str) -> bool:
        same_script = [other for other in valid if other.script == row.script]
        same_language = [
            other for other in same_script if row.lang and other.lang == row.lang
        ]
        peers = same_language if len(same_language) >= rules.min_peers else same_script
        q1, median, q3 = np.percentile(
            [round(peer[column], 3) for peer in peers], [25, 50, 75]
        )
        median_words = math.exp(
            np.median([round(math.log(peer.n_words), 2) for peer in peers])
        )
        width = max(rules.n_sigmas * (q3 - q1) / 1.349, rules.min_widths[metric])
        return abs(row[column] - median) <= width * math.sqrt(
            max(median_words / row.n_words, 1)
        )

    valid = [row for row in results if row.n_words and passes_fixed_limits(row)]
    inliers = [
        row
        for row in valid
        if all(is_inlier(row, *item) for item in rules.measures.items())
    ]
    assert 0 < len(inliers) < len(valid) < len(results)
    assert [row for row in results if row.kept] == inliers


def test_drop_rejected_preserves_input_columns(spark):
    valid_text = generate_text(0, 50)
    docs = create_documents_df(
        spark,
        [
            (1, valid_text),
            (1, valid_text),
            (1, "same id"),
            (None, valid_text),
            (None, None),
        ],
    )
    valid_df = drop_rejected(docs)
    assert valid_df.columns == docs.columns
    assert tuples(valid_df, "doc_id", "text", "kept") == [
        (n, valid_text, "extra") for n in (None, 1, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_rejected(create_documents_df(spark, [])).collect() == []


def test_filter_decisions_agree_with_labels(spark, folder_of):
    data_dir = folder_of("sf0.01")
    results = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled = results.join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    confusion_matrix = Counter(tuples(labelled, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
