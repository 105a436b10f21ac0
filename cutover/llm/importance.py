"""Select documents that resemble a target corpus using importance resampling.

Corpus and target are both modelled as bags of hashed word n-grams (Xie et al., "Data selection for
language models via importance resampling", NeurIPS 2023). A document's weight is the mean log-ratio
of its features. Taking the top weights after adding Gumbel noise samples without replacement.

Texts are scanned twice with Arrow kernels and never shuffled. Logarithms are stored as fixed-point
integers (thousandths), so sums are order-independent and results do not depend on partitioning.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cutover.functions.joins import hint_if_small, splittable_join, union_all
from cutover.functions.ordering import add_row_number
from cutover.functions.workers import register_pickle_by_value
from cutover.llm.expressions import row_key
from cutover.llm.words import TokenizedTexts, lengths_to_offsets, iter_chunks
from cutover.session import run_concurrently
from cutover.storage.scratch import as_table

register_pickle_by_value(__name__)

# All ASCII characters except digits and lowercase letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UNITS_PER_NAT = 1_000
# Each task holds one value per bucket, so this caps the array at 32 MiB.
MAX_BUCKETS = 2**22


@dataclass(frozen=True)
class ResamplingConfig:
    """Feature hashing and sampling settings for importance resampling.

    N-grams of 1 to ``max_n`` words are hashed into ``n_buckets``. ``percent`` percent (rounded
    down) of the documents with at least ``min_words`` words are sampled. Each document's noise is
    derived from ``seed`` and its id.
    """

    max_n: int = 2
    n_buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 0

    def __post_init__(self):
        if (
            self.max_n < 1
            or not 1 <= self.n_buckets <= MAX_BUCKETS
            or not 0 <= self.percent <= 100
        ):
            raise ValueError(
                f"needs max_n >= 1, 1 to {MAX_BUCKETS} buckets and 0 to 100 percent"
            )


def rank_by_importance(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Score each ``(doc_id, text)`` row against ``target`` and rank the sampled rows.

    Returns ``(doc_id, row_key, n_words, n_features, weight, score, rank)``.

    Texts are tokenized by lowercasing A-Z and splitting on ``SEPARATORS``. ``weight`` is the mean
    of the features' log-ratios (see ``fit_log_ratios``), rounded down, and ``score`` adds the noise.
    Sampled rows get a 1-based ``rank`` by descending score and then by id; other rows get null.

    Null and empty texts have no features and a weight of 0. Texts are never truncated. Duplicate
    rows are all counted and get consecutive ranks. Rows with a null id share the same noise and
    sort last in ties. An empty target is treated as a uniform distribution over buckets. Other
    columns are ignored, and empty input gives empty output.
    """
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        fit_log_ratios(docs, target, settings)
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), _document_key().alias("row_key"), "text"
    )
    schema = "doc_id bigint, row_key binary, n_words bigint, n_features bigint, weight bigint"
    weighted = texts.mapInArrow(
        partial(_compute_importance_weights, gains=log_ratios, settings=settings),
        schema,
    )
    scored = weighted.withColumn(
        "score", F.col("weight") + _gumbel_noise(settings.seed)
    )
    return _rank_top_scores(as_table(scored, "importance"), settings)


def resample(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig = ResamplingConfig()
) -> DataFrame:
    """Return the rows sampled by ``rank_by_importance``, with all input columns plus ``rank``.

    If several rows have the same id and text, an arbitrary one is used for all of their ranks.
    """
    ranks = (
        rank_by_importance(docs, target, settings).select("row_key", "rank").dropna()
    )
    ranks = hint_if_small(as_table(ranks, "drawn"))
    keyed = docs.select(F.struct("*").alias("row"), _document_key().alias("row_key"))
    sampled = splittable_join(keyed, ranks, ["row_key"], "semi").dropDuplicates(
        ["row_key"]
    )
    ranked_row = F.col("row").withField("rank", F.col("rank")).alias("row")
    return (
        splittable_join(sampled, ranks, ["row_key"]).select(ranked_row).select("row.*")
    )


def fit_log_ratios(
    docs: DataFrame, target: DataFrame, settings: ResamplingConfig
) -> np.ndarray:
    """Return the log-ratio of each bucket's probability in ``target`` to that in ``docs``.

    Counts use add-one (Laplace) smoothing. Results are scaled by ``UNITS_PER_NAT`` and rounded
    down.
    """

    def compute_smoothed_counts(df: DataFrame) -> np.ndarray:
        count_fn = partial(_count_buckets, settings=settings)
        partial_counts = df.select("text").mapInArrow(
            count_fn, "bucket bigint, n bigint"
        )
        observed = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.ones(settings.n_buckets)
        counts[observed["bucket"].to_numpy()] += observed["n"].to_numpy()
        return counts

    count_jobs = (partial(compute_smoothed_counts, df) for df in (docs, target))
    corpus_counts, target_counts = run_concurrently(docs.sparkSession, *count_jobs)
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return np.floor(UNITS_PER_NAT * np.log(ratios)).astype(np.int64)


def _document_key() -> Column:
    return row_key("doc_id", "text")


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def _rank_top_scores(scored: DataFrame, settings: ResamplingConfig) -> DataFrame:
    """Add ``rank``, using a histogram to find the cutoff score so rows below it are never sorted.

    Scores are logarithms in thousandths, so the histogram has under 200,000 rows for any corpus.
    """
    is_eligible = F.col("n_words") >= settings.min_words
    histogram = scored.filter(is_eligible).groupBy("score").count()
    n_above = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    sample_size = scored.filter(is_eligible).count() * settings.percent // 100
    top_scores = histogram.withColumn("n_above", n_above).filter(
        F.col("n_above") < sample_size
    )
    cutoff_score = top_scores.agg(F.min("score")).first()[0]
    is_candidate = (is_eligible & (F.col("score") >= cutoff_score)).eqNullSafe(True)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "row_key"]
    candidates = add_row_number(scored.filter(is_candidate), [], order, "rank")
    rank = F.when(F.col("rank") <= sample_size, F.col("rank"))
    return union_all(
        [candidates.withColumn("rank", rank), scored.filter(~is_candidate)]
    )


def _split_into_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize as bytes, which is equivalent for ASCII separators and tolerates invalid UTF-8."""
    token_lists = pc.split_pattern_regex(
        pc.ascii_lower(texts).cast(pa.binary()), SEPARATORS
    )
    tokens = pc.list_flatten(token_lists)
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = pc.dictionary_encode(tokens.filter(is_word))
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().fill_null(0).to_numpy())
    ]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def _iter_ngrams(words: TokenizedTexts, max_n: int) -> Iterator[TokenizedTexts]:
    """Yield each text's n-grams for n = 1 to ``max_n``, materializing each distinct one only once.

    An n-gram is encoded as a pair of dictionary indices: its (n-1)-gram prefix and its last word.
    """
    ngrams = words
    starts = np.arange(len(words.codes))
    vocab_size = len(words.distinct)
    yield ngrams
    for shift in range(1, max_n):
        lengths = np.diff(ngrams.bounds)
        has_next_word = starts + shift < np.repeat(words.bounds[1:], lengths)
        starts = starts[has_next_word]
        pairs = (
            ngrams.codes[has_next_word].astype(np.int64) * vocab_size
            + words.codes[starts + shift]
        )
        encoded = pc.dictionary_encode(pa.array(pairs))
        prefix_codes, word_codes = np.divmod(encoded.dictionary.to_numpy(), vocab_size)
        parts = pc.take(ngrams.distinct, prefix_codes), pc.take(
            words.distinct, word_codes
        )
        ngram_vocab = pc.binary_join_element_wise(*parts, b" ")
        ngrams = TokenizedTexts(
            ngram_vocab,
            encoded.indices.to_numpy(),
            lengths_to_offsets(np.maximum(lengths - 1, 0)),
        )
        yield ngrams


def _hash_to_buckets(ngrams: TokenizedTexts, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of every n-gram in every text."""
    vocab = ngrams.distinct.to_numpy(zero_copy_only=False)
    return (np.fromiter(map(zlib.crc32, vocab), np.int64, len(vocab)) % n_buckets).take(
        ngrams.codes
    )


def _count_buckets(
    batches: Iterable[pa.RecordBatch], settings: ResamplingConfig
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(settings.n_buckets, np.int64)
    for chunk in iter_chunks(batches):
        for ngrams in _iter_ngrams(_split_into_words(chunk["text"]), settings.max_n):
            counts += np.bincount(
                _hash_to_buckets(ngrams, len(counts)), minlength=len(counts)
            )
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": counts[nonempty_buckets]})


def _compute_importance_weights(
    batches: Iterable[pa.RecordBatch], gains: Broadcast, settings: ResamplingConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = _split_into_words(chunk["text"])
        n_features, totals = np.zeros((2, len(chunk)), np.int64)
        for ngrams in _iter_ngrams(words, settings.max_n):
            prefix_sums = lengths_to_offsets(
                gains.value.take(_hash_to_buckets(ngrams, settings.n_buckets))
            )
            totals += np.diff(prefix_sums[ngrams.bounds])
            n_features += np.diff(ngrams.bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "row_key": chunk["row_key"],
                "n_words": np.diff(words.bounds),
                "n_features": n_features,
                "weight": totals // np.maximum(n_features, 1),
            }
        )
