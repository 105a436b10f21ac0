"""Forecast queries based on the history in the status log."""

from pyspark.sql import DataFrame, SparkSession

from cutover.forecasts import products, slips, teams
from cutover.workspace import Workspace


def commitment_slip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model that predicts commitment slips, then score recent commitments."""
    data = Workspace(spark, data_dir)
    return slips.predict_slips(
        data.plan, data.updates, data.output("commitment_slip_model")
    )


def team_finish_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's recent velocity and the weeks needed to finish its open tasks at that rate."""
    data = Workspace(spark, data_dir)
    return teams.team_finish_forecast(data.plan, data.updates)


def product_finish_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast product completion dates by propagating learned durations along dependencies."""
    return products.product_finish_forecast(Workspace(spark, data_dir).progress)
