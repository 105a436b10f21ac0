"""A bucketed index of a plan's owners and links, for lookups by owner without a full scan."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import hint_if_small, splittable_join, union_all
from cutover.plans.plan import OWNER_KEY, Plan, to_bidirectional_links
from cutover.session import run_concurrently
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize
from cutover.storage.stored_table import StoredTable
from cutover.vocabulary import PRODUCT, SOURCE

# Owners with more links than this are joined separately, to avoid skew in the bucketed join.
HUB_LINKS = 500_000

_OWNER_SCHEMA = "type_task string, worked_on string"
_OWNERS_SCHEMA = (
    f"{_OWNER_SCHEMA}, name_product string, n_links bigint, present boolean"
)
_LINKS_SCHEMA = f"{_OWNER_SCHEMA}, neighbour string, present boolean"


class PlanChange(NamedTuple):
    """A change set of ``owners`` and ``links``: ``sign`` is 1 for inserts and -1 for deletes.

    An existing owner whose name or links changed is included with a sign of 0.
    """

    owners: DataFrame
    links: DataFrame

    @classmethod
    def from_nothing(cls, plan: Plan) -> "PlanChange":
        """Return the change set for an initial load, which inserts the entire plan."""
        return cls(
            *(df.withColumn("sign", F.lit(1)) for df in (plan.owners, plan.links))
        )


class PlanIndex:
    """Two tables bucketed by owner: ``owners``, and ``links`` with each link in both directions.

    Each link is a separate row, so a product can be added to or removed from a source without
    reading or writing its other links. Deleted rows remain as tombstones with ``present`` false.
    """

    def __init__(self, output: Output):
        self.spark = output.spark
        self.owners = output.bucketed_table("owners", _OWNERS_SCHEMA, OWNER_KEY)
        self.links = output.bucketed_table(
            "links", _LINKS_SCHEMA, [*OWNER_KEY, "neighbour"], OWNER_KEY
        )

    def with_neighbours(self, df: DataFrame) -> DataFrame:
        """Return each input row once per ``neighbour`` of its owner, using an index lookup."""
        matched = self.links.look_up(df).filter("stored.present")
        return matched.select(*df.columns, "stored.neighbour")

    def joined_to_neighbours(self, df: DataFrame) -> DataFrame:
        """Like ``with_neighbours``, but join all links; for inputs that would hit every bucket."""
        links = self.links.read().filter("present").drop("present")
        hubs = (
            self.owners.read().filter(F.col("n_links") > HUB_LINKS).select(*OWNER_KEY)
        )
        if hubs.isEmpty():
            return links.join(df, list(OWNER_KEY))
        hubs = F.broadcast(materialize(hubs))
        hub_rows = hint_if_small(df.join(hubs, list(OWNER_KEY), "semi"))
        non_hub_matches = links.join(hubs, list(OWNER_KEY), "anti").join(
            df, list(OWNER_KEY)
        )
        hub_links = links.join(hubs, list(OWNER_KEY), "semi")
        return non_hub_matches.unionByName(
            splittable_join(hub_links, hub_rows, OWNER_KEY)
        )

    def compare(self, delivery: Plan, is_whole: bool) -> PlanChange:
        """Compute the change set for upserting the products in ``delivery``.

        Only the index rows of those products are read, unless ``is_whole`` marks the delivery as
        a full snapshot, which also deletes the products missing from it. A source is inserted
        with its first link and deleted with its last.
        """
        products = delivery.owners_of_type(PRODUCT).select(*OWNER_KEY, "name_product")
        use_full_scan = is_whole or self.owners.is_many(products.count())

        def read_stored_rows(table: StoredTable) -> DataFrame:
            if not use_full_scan:
                return table.look_up(products).select("stored.*")
            product_rows = table.read().filter(F.col("type_task") == PRODUCT)
            return (
                product_rows
                if is_whole
                else product_rows.join(products, list(OWNER_KEY), "semi")
            )

        def compute_delta(
            table: StoredTable, incoming: DataFrame, *stored_columns: str
        ) -> DataFrame:
            stored = read_stored_rows(table).filter("present")
            inserts = incoming.withColumn("sign", F.lit(1))
            deletes = stored.select(*stored_columns, F.lit(-1))
            net_changes = (
                inserts.union(deletes)
                .groupBy(incoming.columns)
                .agg(F.sum("sign").alias("sign"))
            )
            return materialize(net_changes.filter(F.col("sign") != 0))

        product_changes, link_changes = run_concurrently(
            self.spark,
            lambda: compute_delta(self.owners, products, *products.columns),
            lambda: compute_delta(self.links, delivery.links, "neighbour", "worked_on"),
        )
        return PlanChange(
            self._changed_owners(product_changes, link_changes), link_changes
        )

    def contents(self, change: PlanChange) -> list[tuple[StoredTable, DataFrame]]:
        """Return each table with the rows to upsert for a change, for ``commit_atomically``."""
        is_present = F.col("sign") >= 0
        return [
            (self.owners, change.owners.withColumn("present", is_present)),
            (
                self.links,
                to_bidirectional_links(change.links).withColumn("present", is_present),
            ),
        ]

    def _changed_owners(
        self, product_changes: DataFrame, links: DataFrame
    ) -> DataFrame:
        """Derive the owner changes from the product and link changes.

        A renamed product appears as both a delete and an insert; the insert takes precedence.
        """
        entries = product_changes.select(
            *OWNER_KEY, F.struct("sign", "name_product").alias("entry")
        )
        owner_changes = union_all([entries, to_bidirectional_links(links)]).groupBy(
            *OWNER_KEY
        )
        owner_changes = materialize(
            owner_changes.agg(
                F.max("entry").alias("entry"), F.sum("sign").alias("n_gained")
            )
        )
        n_links = F.zeroifnull("stored.n_links") + F.zeroifnull("n_gained")
        is_in_catalog = F.zeroifnull("entry.sign") >= 0
        is_present = F.when(F.col("type_task") == SOURCE, n_links > 0).otherwise(
            is_in_catalog
        )
        was_present = F.col("stored.present").eqNullSafe(True)
        return materialize(
            self.owners.look_up(owner_changes, keep_missing=True).select(
                *OWNER_KEY,
                F.nvl2("entry", "entry.name_product", "stored.name_product").alias(
                    "name_product"
                ),
                n_links.alias("n_links"),
                (is_present.cast("int") - was_present.cast("int")).alias("sign"),
            )
        )
