"""Queries that read only the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from cutover.operators import catalog_audit, groups, overlap
from cutover.plans import catalog
from cutover.workspace import Workspace


def product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, name and lifecycle status of every catalogue row."""
    return catalog.get_product_list(Workspace(spark, data_dir).catalog)


def product_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the catalogue to one row per listed source."""
    return catalog.explode_product_sources(Workspace(spark, data_dir).catalog)


def distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source systems in the catalogue."""
    return catalog.get_distinct_sources(Workspace(spark, data_dir).catalog)


def resolve_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per product, flagging conflicting entries and duplicate names."""
    return catalog_audit.resolve_products(Workspace(spark, data_dir).catalog)


def source_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by the products and teams that depend on them."""
    return catalog_audit.compute_source_usage(Workspace(spark, data_dir).catalog)


def source_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants of the same source, each of which gets its own tasks."""
    return catalog_audit.find_source_spelling_variants(
        Workspace(spark, data_dir).catalog
    )


def shared_source_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sources that feed the same products and are best migrated together."""
    return overlap.shared_source_pairs(Workspace(spark, data_dir).bare_plan)


def same_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products with identical source sets, which can be migrated as one batch."""
    return overlap.find_same_source_groups(Workspace(spark, data_dir).bare_plan)


def similar_source_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with similar source sets, as candidates to migrate together or merge."""
    return overlap.find_similar_source_sets(Workspace(spark, data_dir).bare_plan)


def approx_source_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of consumers and other sources connected to each source."""
    return overlap.estimate_source_reach(Workspace(spark, data_dir).bare_plan)


def independent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the source-product graph."""
    return groups.independent_groups(Workspace(spark, data_dir).bare_plan)


def balanced_move_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the largest connected component into balanced batches with few links between them."""
    return groups.assign_move_batches(Workspace(spark, data_dir).bare_plan)
