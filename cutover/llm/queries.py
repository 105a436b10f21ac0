"""Queries that apply the corpus operators to whole tables. Each takes ``(spark, data_dir)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm import identifiers, recipes
from cutover.llm.embeddings import find_near_duplicate_vectors
from cutover.llm.expressions import text_or_empty, word_count
from cutover.llm.importance import ResamplingConfig, rank_by_importance
from cutover.llm.jaccard import jaccard_join
from cutover.llm.line_dedup import dedup_lines
from cutover.llm.mixing import mix
from cutover.llm.packing import pack
from cutover.llm.quality import assess_quality
from cutover.llm.sanitisation import sanitise
from cutover.llm.secret_scan import REGEX_RULES, scan_secrets
from cutover.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, read
from cutover.llm.toxicity import ToxicityModel


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read(spark, data_dir, DOCUMENTS)).drop("row_key")


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents with the standard mixture weights, one row per document and epoch."""
    docs = read(spark, data_dir, DOCUMENTS).withColumns(
        {"domain": recipes.source_domain(), "n_tokens": word_count()}
    )
    return mix(docs, recipes.UPSAMPLED, F.col("n_tokens"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component and degree at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read(spark, data_dir, EMBEDDINGS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex matches."""
    scanned = scan_secrets(read(spark, data_dir, DOCUMENTS))
    return scanned.select(
        "doc_id", *_span_summary("secrets", [rule.kind for rule in REGEX_RULES])
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer metrics and quality filter result."""
    results = assess_quality(read(spark, data_dir, DOCUMENTS)).drop("row_key")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_columns = ["doc_id", *count_columns, "base_failed", "kept"]
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    return pack(read(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of the remainder."""
    return dedup_lines(read(spark, data_dir, DOCUMENTS)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 20% of the labels."""
    docs = read(spark, data_dir, DOCUMENTS)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = ToxicityModel.fit(docs, read(spark, data_dir, LABELS).filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's direct and indirect PII spans and a digest of the sanitised text."""
    summary = _span_summary(
        "spans", [pattern.kind for pattern in identifiers.IDENTIFIER_PATTERNS]
    )
    return sanitise(read(spark, data_dir, DOCUMENTS).select("doc_id", "text")).select(
        "doc_id", *summary, F.sha2(text_or_empty(), 256).alias("sanitised_sha256")
    )


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the benchmark and rank the sampled 10% of documents."""
    docs = read(spark, data_dir, DOCUMENTS)
    target = read(spark, data_dir, BENCHMARK)
    ranked = rank_by_importance(docs, target, ResamplingConfig(max_n=1, seed=2024))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def _span_summary(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    """Return a span count for each of ``kinds``, a digest of those spans, and all spans as text."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    return [
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans_col).alias("spans"),
    ]
