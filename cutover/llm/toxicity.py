"""Detect toxic passages as high-scoring segments of a text's word sequence.

* Each word is scored by its log-odds ratio between toxic and clean documents under an informative
  Dirichlet prior (Monroe, Colaresi and Quinn, "Fightin' words", 2008), minus a small penalty.
* All maximal-scoring segments are found in linear time (Ruzzo and Tompa, ISMB 1999).
* In clean text, the number of segments scoring at least ``s`` among ``n`` words is approximately
  Poisson with mean ``rate * n * exp(-decay * s)`` (Karlin and Altschul, PNAS 1990). This gives each
  passage a p-value adjusted for document length.
* The surprisals of the significant passages are summed and mapped to a probability.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import hint_if_small, splittable_join
from cutover.functions.workers import register_pickle_by_value
from cutover.llm.expressions import fingerprint
from cutover.llm.words import (
    TokenizedTexts,
    iter_chunks,
    offsets_to_segment_ids,
    split_words,
    find_word_spans,
)
from cutover.storage.scratch import as_table

register_pickle_by_value(__name__)

# Look up the full word first (hashed if over 64 characters), then back off to shorter stems.
STEM_LENGTHS = (64, 8, 7, 6, 5, 4)

_PUNCTUATION = punctuation + "¡«»¿–—‘’“”„…"
# A term's score for unseen text, and its leave-one-out scores for clean and toxic training texts.
_SCORE_COLUMNS = ("score", "without_clean", "without_toxic")
_SEGMENTS_TYPE = "array<struct<start: bigint, end: bigint, score: double>>"
# Calibration uses histograms. Bins are _BIN wide up to _FINE_RANGE, then double in width each time
# the value doubles, so even scores of a billion need only 120,000 bins.
_BIN, _FINE_RANGE = 0.05, 500.0


@dataclass(frozen=True)
class ToxicityConfig:
    """Parameters for fitting and applying a toxicity model.

    If there are more than ``max_examples`` labels, about that many are sampled by id hash.
    ``prior`` is the number of pseudo-documents added per term, at the corpus's toxicity rate.
    A term is selected if its log-likelihood ratio statistic is at least ``min_statistic``. Selected
    terms are broadcast to every task, so fitting fails if there are more than ``max_terms``.
    ``toll`` is a per-word penalty that ends a passage where the evidence becomes sparse. A passage
    is significant if its p-value relative to clean text is at most ``max_p_value``.
    """

    max_examples: int = 1_000_000
    prior: float = 1.0
    min_statistic: float = 15.0
    max_terms: int = 200_000
    toll: float = 0.05
    max_p_value: float = 0.05


class ExtremeValueDistribution(NamedTuple):
    """The distribution of high segment scores in clean text."""

    log_rate: float
    decay: float

    def surprisal(self, score: Column, n_words: Column) -> Column:
        """Return the negative log p-value of a segment score in a text of ``n_words`` words."""
        log_expected = self.log_rate + F.log(n_words) - self.decay * score
        exact = -F.log(-F.expm1(-F.exp(log_expected)))
        return F.when(log_expected > -30, exact).otherwise(-log_expected)


@dataclass(frozen=True)
class ToxicityModel:
    """Term scores, the null distribution of segment scores, and a logistic calibration curve."""

    terms: pa.Table
    extremes: ExtremeValueDistribution
    intercept: float
    slope: float
    settings: ToxicityConfig

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicityConfig = ToxicityConfig(),
    ) -> "ToxicityModel":
        """Fit a model on the ``(doc_id, text)`` rows that have a label in ``(doc_id, toxic)``.

        Texts are deduplicated and treated as toxic if any of their labels is 1. Rows with a null
        id, text or label are ignored. Both calibration steps use leave-one-out scores. Unless both
        classes are present, every text gets the same score, which is 0.25 if there are no labels
        at all.
        """
        doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
        doc_labels = as_table(
            doc_labels.agg(F.max(F.col("toxic") == 1).alias("toxic")), "labels"
        )
        hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(doc_labels.count() or 1))
        doc_labels = doc_labels.filter(hash_bucket < settings.max_examples)
        texts = docs.select("doc_id", "text").dropna()
        deduplicated = (
            splittable_join(texts, hint_if_small(doc_labels), ["doc_id"])
            .groupBy(fingerprint("text"))
            .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
        )
        examples = as_table(deduplicated.select("text", "toxic"), "examples")
        terms = _fit_term_scores(examples, settings)
        score_index = 1 + F.col("toxic").cast("int")
        segmented = as_table(
            _with_segments(examples, terms, score_index, settings), "segments"
        )
        null_dist = _fit_extreme_value_distribution(segmented.filter(~F.col("toxic")))
        intercept, slope = _fit_logistic_regression(
            _with_evidence(segmented, null_dist, settings)
        )
        return cls(terms, null_dist, intercept, slope, settings)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score, passages)`` for each ``(doc_id, text)``, using only its text.

        ``score`` is the probability that the text is toxic. ``passages`` lists every significant
        ``(start, end, score, p_value)`` in text order, with end-exclusive code point offsets.

        Null and empty texts get no passages and the lowest score. Texts are never truncated.
        Every row is scored, including duplicates and rows with a null id. Other columns are
        ignored, and empty input produces empty output.
        """
        segmented = _with_segments(
            docs.select("doc_id", "text"), self.terms, F.lit(0), self.settings
        )
        log_odds = self.intercept + self.slope * F.log1p("evidence")
        return _with_evidence(segmented, self.extremes, self.settings).select(
            "doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"), "passages"
        )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, total)`` for all maximal-scoring segments, in linear time.

    Each stack entry points to the nearest earlier entry that starts at a lower cumulative score,
    so a search skips the entries that earlier searches have already passed.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    positive_runs = np.flatnonzero(
        np.diff(scores > 0, prepend=False, append=False)
    ).reshape(-1, 2)
    stack: list[_CandidateSegment] = []
    for (start, end), (low, high) in zip(
        positive_runs.tolist(), prefix_sums[positive_runs].tolist()
    ):
        index = len(stack) - 1
        while True:
            while index >= 0 and stack[index].low >= low:
                index = stack[index].lower
            if index < 0 or stack[index].high >= high:
                break
            start, _, low, _, lower_index = stack[index]
            del stack[index:]
            index = lower_index
        stack.append(_CandidateSegment(start, end, low, high, index))
    return [
        (segment.start, segment.end, segment.high - segment.low) for segment in stack
    ]


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    low: float
    high: float
    lower: int


def _fit_term_scores(examples: DataFrame, settings: ToxicityConfig) -> pa.Table:
    """Return ``(stem, term)`` and the ``_SCORE_COLUMNS`` for every significant term."""
    partial_counts = examples.mapInArrow(
        _count_terms, "stem int, term string, toxic bigint, clean bigint"
    )
    sums = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    counts = as_table(partial_counts.groupBy("stem", "term").agg(*sums), "term-counts")
    n_toxic, n_clean = (
        counts.filter(F.col("stem") == STEM_LENGTHS[0]).agg(*sums).first()
    )
    if not (n_toxic and n_clean):
        counts = counts.filter(F.lit(False))
        n_toxic = 1
        n_clean = 1
    toxic_rate = n_toxic / (n_toxic + n_clean)

    def g_statistic(toxic: Column, clean: Column) -> Column:
        counts_and_rates = ((toxic, toxic_rate), (clean, 1 - toxic_rate))
        return 2 * sum(
            F.when(
                n > 0, n * F.log(F.try_divide(n, (toxic + clean) * base_rate))
            ).otherwise(0)
            for n, base_rate in counts_and_rates
        )

    def log_odds(toxic: Column, clean: Column) -> Column:
        odds = (toxic / toxic_rate + settings.prior) / (
            clean / (1 - toxic_rate) + settings.prior
        )
        is_significant = g_statistic(toxic, clean) >= settings.min_statistic
        return F.when((F.least(toxic, clean) >= 0) & is_significant, F.log(odds))

    toxic, clean = F.col("toxic"), F.col("clean")
    scores = [
        log_odds(toxic, clean),
        log_odds(toxic, clean - 1),
        log_odds(toxic - 1, clean),
    ]
    terms = counts.withColumns(dict(zip(_SCORE_COLUMNS, scores))).dropna(
        how="all", subset=_SCORE_COLUMNS
    )
    if (n_terms := terms.count()) > settings.max_terms:
        raise ValueError(f"{n_terms} terms count; raise max_terms or min_statistic")
    return terms.select("stem", "term", *_SCORE_COLUMNS).toArrow()


def _iter_stems(words: TokenizedTexts) -> Iterator[tuple[int, pa.Array]]:
    """Yield each stem length with the distinct words' stems, null where a word is too short."""
    terms = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    n_chars = pc.utf8_length(terms)
    is_long = pc.greater(n_chars, STEM_LENGTHS[0])
    hashes = [
        xxhash.xxh3_128_hexdigest(term.as_buffer()) for term in terms.filter(is_long)
    ]
    full_terms = pc.replace_with_mask(terms, is_long, pa.array(hashes, terms.type))
    yield STEM_LENGTHS[0], pc.if_else(pc.greater(n_chars, 0), full_terms, None)
    for length in STEM_LENGTHS[1:]:
        long_enough = pc.greater_equal(n_chars, length)
        yield length, pc.if_else(
            long_enough, pc.utf8_slice_codeunits(terms, 0, length), None
        )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in the toxic and clean texts of each chunk."""
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        if not len(words.codes):
            continue
        word_text_ids = offsets_to_segment_ids(words.bounds)
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        for length, stems in _iter_stems(words):
            encoded = stems.dictionary_encode()
            n_terms = len(encoded.dictionary)
            codes = encoded.indices.fill_null(-1).to_numpy()[words.codes]
            pairs = np.sort((word_text_ids * n_terms + codes)[codes >= 0])
            text_ids, term_ids = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], n_terms
            )
            yield pa.record_batch(
                {
                    "stem": np.full(n_terms, length, np.int32),
                    "term": encoded.dictionary,
                    "toxic": np.bincount(
                        term_ids[is_toxic[text_ids]], minlength=n_terms
                    ),
                    "clean": np.bincount(
                        term_ids[~is_toxic[text_ids]], minlength=n_terms
                    ),
                }
            )


def _with_segments(
    df: DataFrame, terms: pa.Table, score_index: Column, settings: ToxicityConfig
) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``segments``, using ``_SCORE_COLUMNS[score_index]``."""
    terms_by_length = {
        length: terms.filter(pc.field("stem") == length) for length in STEM_LENGTHS
    }
    broadcast_terms = df.sparkSession.sparkContext.broadcast(terms_by_length)
    schema = (
        f"{df.drop('text').schema.toDDL()}, n_words bigint, segments {_SEGMENTS_TYPE}"
    )
    scan = partial(_scan_batches, shipped=broadcast_terms, toll=settings.toll)
    return df.withColumn("view", score_index).mapInArrow(scan, schema)


def _scan_batches(
    batches: Iterable[pa.RecordBatch], shipped: Broadcast, toll: float
) -> Iterator[pa.RecordBatch]:
    segment_type = pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
    )
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        score_indices = np.repeat(chunk["view"].to_numpy(), np.diff(words.bounds))
        scores = (
            _lookup_word_scores(words, shipped.value)[score_indices, words.codes] - toll
        )
        segments = [
            (
                _to_char_offsets(text, find_maximal_segments(word_scores))
                if word_scores.max(initial=0) > 0
                else []
            )
            for text, word_scores in zip(
                chunk["text"], np.split(scores, words.bounds[1:-1])
            )
        ]
        yield (
            chunk.drop_columns(["text", "view"])
            .append_column("n_words", pa.array(np.diff(words.bounds)))
            .append_column("segments", pa.array(segments, pa.list_(segment_type)))
        )


def _lookup_word_scores(
    words: TokenizedTexts, terms_by_length: dict[int, pa.Table]
) -> np.ndarray:
    """For each score column and distinct word, return the longest scored stem's score, or 0."""
    scores = np.full((len(_SCORE_COLUMNS), len(words.distinct)), np.nan)
    for length, stems in _iter_stems(words):
        terms = terms_by_length[length]
        indices = pc.index_in(stems, terms["term"].combine_chunks())
        stem_scores = [terms[name].take(indices).to_numpy() for name in _SCORE_COLUMNS]
        scores = np.where(np.isnan(scores), stem_scores, scores)
    return np.nan_to_num(scores)


def _to_char_offsets(
    text: pa.Scalar, segments: Sequence[tuple[int, int, float]]
) -> list[tuple]:
    spans = find_word_spans(text.as_py())
    return [
        (spans[start, 0], spans[end - 1, 1], total) for start, end, total in segments
    ]


def _with_evidence(
    segmented: DataFrame, null_dist: ExtremeValueDistribution, settings: ToxicityConfig
) -> DataFrame:
    """Add significant ``passages`` and ``evidence``: their total surprisal or the top segment's."""

    def surprisal(segment: Column) -> Column:
        return null_dist.surprisal(segment["score"], F.col("n_words"))

    with_p_values = F.transform(
        "segments", lambda seg: seg.withField("p_value", F.exp(-surprisal(seg)))
    )
    passages = F.filter(
        with_p_values, lambda seg: seg["p_value"] <= settings.max_p_value
    )
    total_surprisal = F.aggregate(
        "passages", F.lit(0.0), lambda acc, seg: acc + surprisal(seg)
    )
    max_surprisal = F.array_max(F.transform("segments", surprisal))
    return segmented.withColumn("passages", passages).withColumn(
        "evidence", F.greatest(total_surprisal, max_surprisal)
    )


def _collect_histogram(df: DataFrame, value: Column, *aggregates: Column) -> np.ndarray:
    """Bin a non-negative value; return a row of ascending bin edges and one row per aggregate."""
    width = _BIN * F.pow(2, F.ceil(F.log2(F.greatest(value / _FINE_RANGE, F.lit(1.0)))))
    binned = df.groupBy(F.ceil(value / width) * width).agg(*aggregates)
    return np.array(sorted(binned.collect()), float).reshape(-1, 1 + len(aggregates)).T


def _fit_extreme_value_distribution(clean_df: DataFrame) -> ExtremeValueDistribution:
    """Fit the tail by maximum likelihood, using each clean text's highest segment score.

    Low scores come from single words and are uninformative about the tail, so scores up to the
    median positive score are left-censored. Exact log-odds of independent words would have a decay
    rate of 1; a one-word pseudo-observation makes the fit fall back to that when scores are sparse.
    """
    max_score = F.zeroifnull(F.array_max("segments.score"))
    scores, n_words, n_texts = _collect_histogram(
        clean_df, max_score, F.sum("n_words"), F.count_if(max_score > 0)
    )
    threshold = (
        scores[np.searchsorted(n_texts.cumsum(), n_texts.sum() / 2)]
        if n_texts.any()
        else 0.0
    )
    excess = np.append(np.maximum(scores - threshold, 0), 1)
    n_words = np.append(n_words, 1)
    n_texts = np.append(n_texts * (scores > threshold), 1)
    decays = np.geomspace(0.02, 10, 400)
    rates = n_texts.sum() / (np.exp(-np.outer(decays, excess)) @ n_words)
    best_index = np.argmax(
        n_texts.sum() * np.log(rates * decays) - decays * (n_texts @ excess)
    )
    decay = float(decays[best_index])
    return ExtremeValueDistribution(
        float(np.log(rates[best_index]) + decay * threshold), decay
    )


def _fit_logistic_regression(evidence_df: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of the label on ``log1p(evidence)`` using Newton's method.

    A small ridge penalty and two pseudo-observations with zero evidence and a 25% toxicity rate
    keep the coefficients finite when the classes are perfectly separable or there are no examples.
    """
    observed = _collect_histogram(
        evidence_df, F.col("evidence"), F.count("*"), F.count_if("toxic")
    )
    evidence, n_texts, n_toxic = np.column_stack([observed, [0.0, 2, 0.5]])
    design = np.column_stack([np.ones_like(evidence), np.log1p(evidence)])
    weights, ridge = np.zeros(2), np.diag([0.0, 0.1])
    for _ in range(100):
        predicted = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (n_toxic - n_texts * predicted) - ridge @ weights
        hessian = (design.T * (n_texts * predicted * (1 - predicted))) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    if weights[1] < 0:
        return float(np.log(n_toxic.sum() / (n_texts - n_toxic).sum())), 0.0
    return float(weights[0]), float(weights[1])
