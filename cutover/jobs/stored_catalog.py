"""Persist the catalogue as a table and upsert new deliveries into it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import splittable_join
from cutover.operators.catalog_changes import UNCHANGED, classify_delivered_products
from cutover.plans import catalog as catalogs
from cutover.sources.schemas import CATALOG
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize


class StoredCatalog:
    """A table of deduplicated catalogue rows. Rows without a product id are quarantined."""

    def __init__(self, output: Output):
        self.output = output
        self.table = output.stored_table("catalog", CATALOG.ddl, ["id_product"])

    def initialize(self, catalog: DataFrame) -> None:
        """Write the initial catalogue if the table does not exist yet."""
        if not self.table.exists():
            self.table.replace(self._usable(catalog, "initial"))

    def merge(self, delivery: DataFrame, name: str) -> DataFrame:
        """Upsert the delivered rows by product id and return the outcome for each product.

        Only changed products are written, so merging a delivery is idempotent.
        """
        delivery = self._usable(delivery, name)
        outcomes = materialize(classify_delivered_products(self.table.read(), delivery))
        changed = outcomes.filter(F.col("outcome") != UNCHANGED)
        self.table.upsert(
            splittable_join(delivery, changed, ["id_product"], "semi"), name
        )
        return outcomes

    def _usable(self, df: DataFrame, delivery_name: str) -> DataFrame:
        df = CATALOG.conform(df)
        self.output.for_delivery(delivery_name).quarantine(
            "catalog_rows", catalogs.rows_without_id(df)
        )
        return catalogs.rows_with_id(df).select(*CATALOG.columns).distinct()
