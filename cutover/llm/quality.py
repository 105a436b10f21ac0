"""Filter out documents whose tokenizer metrics are outliers for their language and script.

Three metrics are computed per document for each public tokenizer vocabulary:

* ``chars_per_token``: word characters per token. Noisy text splits into short tokens.
* ``fallback_share``: the fraction of byte-fallback tokens, which is high in wrongly decoded text.
* ``token_entropy``: the collision (order 2 Renyi) entropy of the tokens, in bits. Unlike Shannon
  entropy it can be estimated without length bias, and it drops as soon as a few tokens dominate.

Normal ranges depend on language and script, so each has fixed limits that are tightened by bounds
fitted to the corpus. The fixed limits reject junk even when it is common enough to skew the fit.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.constants import look_up
from cutover.functions.joins import hint_if_small, splittable_join
from cutover.functions.workers import register_pickle_by_value
from cutover.llm import vocabularies
from cutover.llm.expressions import ASCII_WHITESPACE, row_key
from cutover.llm.vocabularies import Vocabulary
from cutover.llm.words import (
    TokenizedTexts,
    lengths_to_offsets,
    iter_chunks,
    to_code_points,
    hash_ngrams,
    offsets_to_segment_ids,
    split_words,
)
from cutover.storage.scratch import as_table

register_pickle_by_value(__name__)

SYMBOLS = "#*$%&|<>"
# Recognised Unicode scripts. A text is assigned the script with the highest letter count.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Telugu",
    "Thai",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Hiragana",
    "Katakana",
    "Han",
)
REPEAT_WINDOW = 5
WORD_CACHE_SIZE = 500_000

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRIC_COLUMNS = ("chars_per_token", "fallback_share", "token_entropy")
_SCRIPT_NAMES = ("None", "Other", *SCRIPTS)
_PLAIN, _BLANK, _SYMBOL, _NO_SCRIPT, _OTHER_SCRIPT, _FIRST_SCRIPT = range(6)
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


class ScriptLimits(NamedTuple):
    """Fixed metric limits that hold for every language written in a script."""

    min_chars_per_token: float
    max_fallback_share: float


# Limits for the scripts that public vocabularies cover. Texts with no letters always fail.
SCRIPT_LIMITS = {
    "None": ScriptLimits(0.0, -1.0),
    "Latin": ScriptLimits(1.15, 0.4),
    "Cyrillic": ScriptLimits(0.9, 0.4),
    **dict.fromkeys(
        ("Greek", "Hebrew", "Arabic", "Hiragana", "Katakana"), ScriptLimits(0.55, 0.6)
    ),
    **dict.fromkeys(("Devanagari", "Thai", "Hangul", "Han"), ScriptLimits(0.4, 0.85)),
}
# ISO 639-1 codes of widely used languages, grouped by script.
LANGUAGES_BY_SCRIPT = {
    "Latin": "ca cs da de en es et fi fr hr hu id it lt lv ms nl no pl pt ro sk sl sv sw tr vi",
    "Cyrillic": "be bg kk mk ru uk",
    "Greek": "el",
    "Hebrew": "he",
    "Arabic": "ar fa ur",
    "Devanagari": "hi mr ne",
    "Thai": "th",
    "Hangul": "ko",
    "Han": "ja zh",
}


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the document quality filter.

    The base rules reject a document with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of its words in repeated 5-grams.

    Every document must be within the ``limits`` for its script. Scripts without limits may be
    tokenised entirely as fallback bytes. This is accepted unless the document's ``lang`` is in
    ``LANGUAGES_BY_SCRIPT``, in which case the limits for that language's script apply.

    Fitted bounds are centred on the median of the document's peer group: the same language and
    script, or just the same script if that group is smaller than ``min_peers``. They extend
    ``n_sigmas`` robust standard deviations on each side, but at least the metric's ``min_widths``
    entry. They are widened for documents shorter than the group median, whose metrics vary more.
    """

    vocabularies: Mapping[str, str] = field(
        default_factory=lambda: {
            "piece": "piece_bpe_32k.model",
            "byte": "byte_bpe_multi_50k.tiktoken",
        }
    )
    min_words: int = 10
    max_repeat_percent: int = 20
    limits: Mapping[str, ScriptLimits] = field(default_factory=SCRIPT_LIMITS.copy)
    min_peers: int = 15
    n_sigmas: float = 5.0
    min_widths: Mapping[str, float] = field(
        default_factory=lambda: {
            "chars_per_token": 0.4,
            "fallback_share": 0.1,
            "token_entropy": 0.6,
        }
    )

    @property
    def measures(self) -> dict[str, str]:
        """Mapping from each per-vocabulary column name to the metric it holds."""
        return {
            f"{name}_{metric}": metric
            for name in self.vocabularies
            for metric in _METRIC_COLUMNS
        }


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics, fit bounds to them and check each document against the bounds."""
    metrics = as_table(compute_quality_metrics(docs, rules), "measures")
    return apply_metric_bounds(
        metrics, as_table(fit_metric_bounds(metrics, rules), "bands"), rules
    )


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns and duplicate rows."""
    rejected = as_table(
        assess_quality(docs, rules).filter(~F.col("kept")).select("row_key"), "rejected"
    )
    keyed = docs.select(F.struct("*").alias("row"), _document_key().alias("row_key"))
    return splittable_join(keyed, hint_if_small(rejected), ["row_key"], "anti").select(
        "row.*"
    )


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute counts, script, metrics and ``base_failed`` for each ``(doc_id, text, lang)`` row.

    Words are split on ASCII whitespace. ``word_chars`` counts their characters, ``n_symbols`` the
    characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words in 5-grams that occur more than once in the text. ``family``
    is the MinHash of the text's 5-grams, which near-duplicates are likely to share.

    Null and blank texts get zero counts and null metrics. Long texts are never truncated. Every
    row gets a result, including duplicates and rows with a null id. Other columns are ignored,
    and empty input produces empty output.
    """
    loaded = {
        name: vocabularies.load(docs.sparkSession, file, WORD_CACHE_SIZE)
        for name, file in rules.vocabularies.items()
    }
    columns = [
        "doc_id bigint, lang string, row_key binary, family bigint, script string",
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        *(f"{name} double" for name in rules.measures),
    ]
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "lang", _document_key().alias("row_key"), "text"
    )
    compute_metrics = partial(
        _compute_batch_metrics, loaded=loaded, classes=_build_char_class_table()
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return texts.mapInArrow(compute_metrics, ", ".join(columns)).withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )


def fit_metric_bounds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit metric bounds for each peer group and return them as ``(peers, bands)`` rows.

    Only documents that pass the base rules and script limits are used. Each ``family`` counts
    once, so a heavily duplicated text cannot skew the bounds. Values are rounded first, so exact
    quartiles can be computed from bounded-size histograms that are combined before the shuffle.
    """

    def fit_bounds(column: str, metric: str) -> Column:
        quartiles = F.percentile(F.round(column, 3), [0.25, 0.5, 0.75])
        width = rules.n_sigmas * (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA
        width = F.greatest(width, F.lit(rules.min_widths[metric]))
        return F.struct(quartiles[1].alias("centre"), width.alias("width")).alias(
            column
        )

    median_length = F.exp(F.median(F.round(F.log("n_words"), 2))).alias("n_words")
    bounds = F.struct(
        median_length, *(fit_bounds(*entry) for entry in rules.measures.items())
    )
    exceeds_limits = F.array_contains(
        F.array(*_exceeds_script_limits(rules).values()), True
    )
    return (
        metrics.filter(~F.col("base_failed") & ~exceeds_limits)
        .groupBy("lang", "script", "family")
        .agg(*(F.max(column).alias(column) for column in ("n_words", *rules.measures)))
        .withColumn("peers", F.explode(F.array_compact(F.array(*_peer_groups()))))
        .groupBy("peers")
        .agg(bounds.alias("bands"), F.count("*").alias("n_peers"))
        .filter(F.col("n_peers") >= rules.min_peers)
        .select("peers", "bands")
    )


def apply_metric_bounds(
    metrics: DataFrame, bounds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``outside``, an array of out-of-bounds metric names, and the ``kept`` flag.

    The bounds may have been fitted to another corpus. A document with no language falls back to
    the bounds for its script. If its script has no fitted bounds either, the fixed limits still
    apply. Bounds are inclusive.
    """
    bounds, df = hint_if_small(bounds), metrics
    for name, peer_key in zip(("of_language", "of_script"), _peer_groups()):
        df = splittable_join(
            df.withColumn("peers", peer_key), bounds, ["peers"], "left"
        )
        df = df.withColumnRenamed("bands", name)
    fitted = F.coalesce("of_language", "of_script")
    width_scale = F.sqrt(
        F.greatest(F.try_divide(fitted["n_words"], F.col("n_words")), F.lit(1.0))
    )
    violations = _exceeds_script_limits(rules)
    for name in rules.measures:
        violations[name] |= (
            F.abs(F.col(name) - fitted[name]["centre"])
            > fitted[name]["width"] * width_scale
        )
    failed_metrics = [
        F.when(is_outside, name) for name, is_outside in violations.items()
    ]
    df = df.select(
        *metrics.columns, F.array_compact(F.array(*failed_metrics)).alias("outside")
    )
    return df.withColumn("kept", ~F.col("base_failed") & (F.size("outside") == 0))


def _document_key() -> Column:
    return row_key("doc_id", "text", "lang")


def _peer_groups() -> tuple[Column, Column]:
    """Return the language-level and script-level peer group keys.

    The script-level key is null for ``Other``, whose scripts are too diverse to form one group.
    """
    return F.concat("script", F.lit("/"), "lang"), F.nullif("script", F.lit("Other"))


def _exceeds_script_limits(rules: QualityRules) -> dict[str, Column]:
    """Return a predicate per metric column that is true when it violates the script limits."""
    script_by_lang = {
        code: script
        for script, codes in LANGUAGES_BY_SCRIPT.items()
        for code in codes.split()
    }
    get_limits = partial(look_up, table=dict(rules.limits), value_type="array<double>")
    limits = F.coalesce(
        get_limits(F.col("script")), get_limits(look_up(F.col("lang"), script_by_lang))
    )

    def exceeds_limit(value: Column, metric: str) -> Column:
        checks = {
            "chars_per_token": value < limits[0],
            "fallback_share": value > limits[1],
        }
        return checks.get(metric, F.lit(False)).eqNullSafe(True)

    return {
        name: exceeds_limit(F.col(name), metric)
        for name, metric in rules.measures.items()
    }


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to class: whitespace, symbol, letter script or plain."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(all_chars), _PLAIN, np.uint8)
    for letters in regex.finditer(r"\p{L}+", all_chars):
        classes[slice(*letters.span())] = _OTHER_SCRIPT
    is_letter = classes == _OTHER_SCRIPT
    for class_id, script in enumerate(SCRIPTS, _FIRST_SCRIPT):
        for match in regex.finditer(rf"\p{{Script={script}}}+", all_chars):
            classes[slice(*match.span())] = class_id
    classes[~is_letter] = _PLAIN
    classes[to_code_points(ASCII_WHITESPACE)] = _BLANK
    classes[to_code_points(SYMBOLS)] = _SYMBOL
    return classes


def _compute_batch_metrics(
    batches: Iterable[pa.RecordBatch],
    loaded: Mapping[str, Vocabulary],
    classes: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    n_classes = _FIRST_SCRIPT + len(SCRIPTS)
    for chunk in iter_chunks(batches):
        texts, words = chunk["text"].fill_null("").to_pylist(), split_words(
            chunk["text"]
        )
        class_counts = np.array(
            [
                np.bincount(classes.take(to_code_points(text)), minlength=n_classes)
                for text in texts
            ]
        )
        ngrams, starts = hash_ngrams(words.hashes(), words.bounds, REPEAT_WINDOW)
        doc_ngrams = np.split(
            ngrams.view(np.int64), np.searchsorted(starts, words.bounds[1:-1])
        )
        columns = {name: chunk[name] for name in ("doc_id", "lang", "row_key")} | {
            "family": np.array(
                [hashes.min(initial=2**63 - 1) for hashes in doc_ngrams]
            ),
            "script": pa.array(_SCRIPT_NAMES).take(
                class_counts[:, _NO_SCRIPT:].argmax(axis=1)
            ),
            "n_words": np.diff(words.bounds),
            "word_chars": class_counts.sum(axis=1) - class_counts[:, _BLANK],
            "n_symbols": class_counts[:, _SYMBOL],
            "n_dup_lines": np.fromiter(map(_count_duplicate_lines, texts), np.int64),
            "n_repeat_words": _count_repeated_words(words, ngrams, starts),
        }
        for name, vocabulary in loaded.items():
            values = _compute_tokenizer_metrics(
                vocabulary, words, columns["word_chars"]
            )
            for metric, value in zip(_METRIC_COLUMNS, values):
                columns[f"{name}_{metric}"] = pa.array(
                    value, mask=columns["n_words"] == 0
                )
        yield pa.record_batch(columns)


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(ASCII_WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    words: TokenizedTexts, ngrams: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    ngrams = ngrams + offsets_to_segment_ids(words.bounds)[starts].astype(np.uint64)
    order = np.argsort(ngrams)
    duplicates = np.flatnonzero(np.diff(ngrams[order]) == 0)
    repeat_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    is_repeated = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + shift] = True
    return np.diff(lengths_to_offsets(is_repeated)[words.bounds])


def _compute_tokenizer_metrics(
    vocabulary: Vocabulary, words: TokenizedTexts, n_chars: np.ndarray
) -> list[np.ndarray]:
    """Return ``chars_per_token``, ``fallback_share`` and ``token_entropy`` for each text."""
    ids, offsets = vocabulary.encode(words)
    n_tokens = np.maximum(np.diff(offsets), 1)
    is_byte = np.isin(np.arange(ids.max(initial=0) + 1), vocabulary.byte_ids())
    n_bytes, n_collisions = np.zeros((2, len(n_tokens)))
    for text_idx in np.flatnonzero(np.diff(offsets)):
        tokens, counts = np.unique(
            ids[offsets[text_idx] : offsets[text_idx + 1]], return_counts=True
        )
        n_bytes[text_idx] = counts[is_byte[tokens]].sum()
        n_collisions[text_idx] = counts @ (counts - 1)
    # Smooth with one extra colliding pair so the entropy stays finite when no token repeats.
    entropy = np.log2((n_tokens * (n_tokens - 1.0) + 2) / (n_collisions + 2))
    return [n_chars / n_tokens, n_bytes / n_tokens, entropy]
