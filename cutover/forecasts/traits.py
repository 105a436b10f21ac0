"""Owner-level features from the catalog, used to predict task durations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.plans import catalog as catalogs
from cutover.plans.plan import OWNER_KEY, Plan
from cutover.vocabulary import PRODUCT, SOURCE


def build_owner_features(plan: Plan) -> DataFrame:
    """Return each owner's link count, team and external delivery flag.

    A source is assigned to the team that lists it most often.
    """
    products_df = catalogs.get_product_labels(
        plan.catalog, "scrum_team", "in_external_delivery"
    )
    sources_df = (
        catalogs.get_source_listings(plan.catalog)
        .filter(F.col("scrum_team").isNotNull())
        .groupBy("source", "scrum_team")
        .count()
        .groupBy("source")
        .agg(F.max(F.struct("count", "scrum_team"))["scrum_team"])
    )
    features_df = (
        products_df.select(F.lit(PRODUCT), "*")
        .union(sources_df.select(F.lit(SOURCE), "*", F.lit(None)))
        .toDF(*OWNER_KEY, "scrum_team", "in_external_delivery")
    )
    return plan.owners.select(*OWNER_KEY, "n_links").join(
        features_df, list(OWNER_KEY), "left"
    )
