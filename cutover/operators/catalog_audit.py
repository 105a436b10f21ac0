"""Data quality checks and source usage statistics for the catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import splittable_join, union_all
from cutover.functions.ordering import rank_by_count
from cutover.functions.statuses import percentage
from cutover.functions.text import normalize_name
from cutover.plans import catalog as catalogs
from cutover.storage.scratch import materialize


def resolve_products(catalog: DataFrame) -> DataFrame:
    """Deduplicate products, counting conflicting rows and other products with the same name."""
    products = materialize(
        catalogs.get_product_list(catalogs.rows_with_id(catalog))
        .groupBy("id_product", "name_product", "status_product")
        .count()
        .groupBy("id_product")
        .agg(
            F.max(F.struct("name_product", "status_product")).alias("chosen"),
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_variants"),
        )
        .select("id_product", "chosen.*", "n_rows", "n_variants")
    )
    duplicate_names = (
        products.filter(F.col("name_product") != "")
        .groupBy("name_product")
        .agg((F.count("*") - 1).alias("n_namesakes"))
        .filter(F.col("n_namesakes") > 0)
    )
    return splittable_join(products, duplicate_names, ["name_product"], "left").select(
        *products.columns, F.zeroifnull("n_namesakes").alias("n_namesakes")
    )


def compute_source_usage(catalog: DataFrame) -> DataFrame:
    """Rank sources by product count, also counting their single-source products and teams."""
    links = catalogs.links(catalog)
    single_source_products = (
        links.groupBy("id_product")
        .agg(F.min("source").alias("source"), F.count("*").alias("n_sources"))
        .filter(F.col("n_sources") == 1)
    )
    teams = (
        catalogs.get_source_listings(catalog)
        .select("source", "scrum_team")
        .dropna()
        .distinct()
    )
    metric_dfs = {
        "n_products": links,
        "n_exclusive": single_source_products,
        "n_teams": teams,
    }
    total_products = catalog.agg(F.count_distinct("id_product")).scalar()
    usage = (
        union_all(
            df.select("source", F.lit(1).alias(name)) for name, df in metric_dfs.items()
        )
        .groupBy("source")
        .agg(*(F.count(name).alias(name) for name in metric_dfs))
        .withColumn("pct_products", percentage("n_products", total_products))
    )
    return rank_by_count(usage, "n_products", "usage_rank")


def find_source_spelling_variants(
    catalog: DataFrame, source_counts: DataFrame | None = None
) -> DataFrame:
    """Return sources that differ only in case and separators, with the most common spelling.

    Pass ``source_counts`` to reuse precomputed ``n_products`` counts per ``source``.
    """
    if source_counts is None:
        source_counts = (
            catalogs.links(catalog)
            .groupBy("source")
            .agg(F.count("*").alias("n_products"))
        )
    spellings = materialize(
        source_counts.select(
            "source", normalize_name("source").alias("folded"), "n_products"
        )
    )
    most_used = F.min(F.struct(-F.col("n_products"), "source"))["source"]
    variant_groups = (
        spellings.filter(F.col("folded") != "")
        .groupBy("folded")
        .agg(F.count("*").alias("n_spellings"), most_used.alias("preferred"))
        .filter(F.col("n_spellings") > 1)
    )
    return splittable_join(spellings, variant_groups, ["folded"]).select(
        *spellings.columns, "preferred"
    )
