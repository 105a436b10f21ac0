"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to the shared
checkpoint directory and read back by the next stage, so losing an executor never requires
recomputing more than one stage.

Every stage processes texts of any length without truncation and returns an empty DataFrame for
empty input. All stages except the last pass extra columns through, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cutover.llm import recipes
from cutover.llm.expressions import WORD_PATTERN, word_count
from cutover.llm.jaccard import drop_near_duplicates
from cutover.llm.line_dedup import dedup_lines
from cutover.llm.mixing import mix
from cutover.llm.packing import pack
from cutover.llm.quality import QualityRules, drop_rejected
from cutover.llm.tables import DOCUMENTS, read
from cutover.session import build_session, apply_tuning
from cutover.storage import files
from cutover.storage.outputs import Output
from cutover.storage.scratch import new_scratch_path

# A document is a duplicate if less than this share of its characters survives line deduplication.
MIN_UNIQUE_SHARE = 0.2


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outside their token fertility range.

    Null and empty texts count as too short. A text with no language is checked against the range
    for its script. IDs are ignored, so duplicate rows are kept or dropped together. Range bounds
    are inclusive.
    """
    apply_tuning(spark)
    return drop_rejected(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, keeping every row even if it ends up empty.

    A document left with less than ``MIN_UNIQUE_SHARE`` of its characters, or with too few words
    for the quality rules, is treated as a duplicate. Its text is cleared like that of an exact
    duplicate, so that the next stage removes both.

    Null and empty texts are unchanged. Rows with the same ID count as one document, and null IDs
    sort last. ``n_chars`` is updated to the length of the remaining text.
    """
    apply_tuning(spark)
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    is_mostly_duplicate = F.length("text") < MIN_UNIQUE_SHARE * F.length(
        "document.text"
    )
    should_clear = (F.col("n_dropped") > 0) & (
        is_mostly_duplicate | (word_count() < QualityRules.min_words)
    )
    deduped_df = deduped_df.withColumn(
        "text", F.when(should_clear, "").otherwise(F.col("text"))
    )
    document = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    return deduped_df.select(document.alias("document")).select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per group of near duplicates (5-word shingles, Jaccard similarity >= 0.8).

    The document with the smallest ID is kept; null IDs sort last. Duplicate rows are reduced to
    one, and all null and blank texts form a single group.
    """
    apply_tuning(spark)
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words without replacement, using the standard mixture weights.

    A null language or source forms its own stratum. Null and blank texts are never sampled. Within
    a stratum, rows with the same ID, or with a null ID, are sampled together.
    """
    apply_tuning(spark)
    domain = recipes.source_domain().alias("domain")
    document = F.struct("*").alias("document")
    non_blank_df = docs.filter(F.col("text").rlike(WORD_PATTERN))
    candidates_df = non_blank_df.select(
        "doc_id", "text", domain, "lang", "source", document
    )
    return mix(candidates_df, recipes.SINGLE_PASS).select("document.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack the token IDs into sequences of length 4096.

    A null or empty text yields only the end token. Duplicate rows and rows with a null ID are all
    packed.
    """
    apply_tuning(spark)
    return pack(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on a directory's ``documents`` table and return the packed segments.

    Pass the ``work_dir`` of an interrupted run on the same documents to resume from its last
    completed stage.
    """
    checkpoints = Output(spark, work_dir or new_scratch_path(spark, "pipeline"))
    df = read(spark, sf_dir, DOCUMENTS)
    is_checkpointed = True
    for name, stage in STAGES:
        is_checkpointed = is_checkpointed and files.exists(
            spark, checkpoints.path(f"{name}/_SUCCESS")
        )
        df = (
            checkpoints.read(name)
            if is_checkpointed
            else checkpoints.write(name, stage(spark, df, sf_dir))
        )
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--work", help="shared folder for the stages, from which a rerun resumes"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.work).write.parquet(arguments.output)
