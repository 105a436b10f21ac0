"""Extract products, sources and the links between them from the catalog.

The catalog is dirty: ids can be duplicated or null, and lists can contain duplicates. A row
with a null id contributes neither a product nor a source to a plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.text import explode_list_cell


def get_product_list(catalog: DataFrame) -> DataFrame:
    """Return the id, name and lifecycle status of every row, without cleaning."""
    return catalog.select("id_product", "name_product", "status_product")


def explode_product_sources(catalog: DataFrame) -> DataFrame:
    """Explode the source list to one row per entry, without cleaning; a null list keeps its row."""
    return explode_list_cell(catalog, "source_systems", keep_null=True)


def get_distinct_sources(catalog: DataFrame) -> DataFrame:
    """Return the distinct sources across all rows, including null if any row has none."""
    return explode_product_sources(catalog.select("source_systems")).distinct()


def rows_with_id(catalog: DataFrame) -> DataFrame:
    """Return the rows with a non-null product id."""
    return catalog.filter(F.col("id_product").isNotNull())


def rows_without_id(catalog: DataFrame) -> DataFrame:
    """Return the rows with a null product id."""
    return catalog.filter(F.col("id_product").isNull())


def deduplicate_products(catalog: DataFrame) -> DataFrame:
    """Return one row per product, resolving conflicts with the maximum (name, status) pair."""
    max_name_status = F.max(F.struct("name_product", "status_product")).alias("chosen")
    return (
        rows_with_id(catalog)
        .groupBy("id_product")
        .agg(max_name_status)
        .select("id_product", "chosen.*")
    )


def get_product_labels(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return one row per product with the maximum non-null value of each of ``columns``."""
    labels = [F.max(column).alias(column) for column in columns]
    return rows_with_id(catalog).groupBy("id_product").agg(*labels)


def get_source_listings(catalog: DataFrame) -> DataFrame:
    """Explode the rows with a product id to one row per listed ``source``, keeping duplicates."""
    return explode_list_cell(rows_with_id(catalog), "source_systems").withColumn(
        "source", F.col("source_systems")
    )


def links(catalog: DataFrame) -> DataFrame:
    """Return the distinct ``(source, id_product)`` pairs."""
    # Neither column is ever null. The explicit filter stops joins from inferring it for only some
    # uses of the links, which would prevent Spark from reusing one shuffle across them.
    return (
        get_source_listings(catalog)
        .select("source", "id_product")
        .filter("source IS NOT NULL")
        .distinct()
    )


def get_product_consumers(catalog: DataFrame) -> DataFrame:
    """Return the distinct ``(id_product, consumer)`` pairs, ignoring empty entries."""
    consumer_lists = rows_with_id(catalog).select(
        "id_product", F.col("consumers").alias("consumer")
    )
    return (
        explode_list_cell(consumer_lists, "consumer")
        .filter(F.col("consumer") != "")
        .distinct()
    )
