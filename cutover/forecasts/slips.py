"""Predict which newly committed tasks will slip, i.e. not be done within a sprint.

A logistic regression models slips from the step, the owner's link count and the delivery type.
The residuals are attributed to the team as an offset to the log odds. The number of teams is
unbounded, so the offsets are stored in a table rather than as model coefficients.
All features come from the catalog, which prevents leakage from events after a task's start.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.forecasts.traits import build_owner_features
from cutover.functions.constants import create_literal_df
from cutover.functions.dates import SPRINT_DAYS, days, moment
from cutover.functions.joins import splittable_join, union_all
from cutover.operators import sprints
from cutover.plans import updates as log
from cutover.plans.plan import OWNER_KEY, Plan
from cutover.session import run_concurrently
from cutover.storage.outputs import Output
from cutover.storage.scratch import materialize

HOLDOUT_DAYS = 8 * SPRINT_DAYS

# Prior precision of a team's offset, equivalent to a standard deviation of 0.5 in log odds.
TEAM_SHRINKAGE = 4.0
_FEATURES = ["step", "log_links", "in_external_delivery"]


@dataclass(frozen=True)
class SlipModel:
    """A fitted logistic regression and its ``(scrum_team, offset)`` table."""

    regression: LogisticRegressionModel
    teams: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> "SlipModel":
        """Fit the model on labelled rows from ``build_commitment_features``."""
        # Identical examples are aggregated into weighted rows. One pseudo-observation per class
        # lets the fit succeed on an empty training set.
        prior_df = create_literal_df(
            training_df.sparkSession,
            [(True, 1), (False, 1)],
            slipped="boolean",
            count="bigint",
        )
        weighted_df = union_all(
            [training_df.groupBy(*_FEATURES, "slipped").count(), prior_df]
        )
        label = F.col("slipped").cast("double")
        estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
        regression = estimator.fit(
            _hash_features(materialize(weighted_df)).withColumn("label", label)
        )

        p_slip = _sigmoid(F.col("log_odds"))
        offset = F.sum(label - p_slip) / (F.sum(p_slip * (1 - p_slip)) + TEAM_SHRINKAGE)
        offsets_df = (
            _predict_log_odds(regression, training_df)
            .groupBy("scrum_team")
            .agg(offset.alias("offset"))
        )
        return cls(regression, materialize(offsets_df))

    @classmethod
    def load(cls, output: Output) -> "SlipModel":
        """Load a model written by ``save``."""
        return cls(
            LogisticRegressionModel.load(output.path("regression")),
            output.read("teams"),
        )

    def save(self, output: Output) -> None:
        """Save the model, overwriting any existing one."""
        run_concurrently(
            output.spark,
            lambda: output.publish("regression", self.regression.save),
            lambda: output.write("teams", self.teams),
        )

    def score(self, commitments_df: DataFrame) -> DataFrame:
        """Add the slip probability ``p_slip``. Unseen teams get an offset of zero."""
        scored_df = _predict_log_odds(self.regression, commitments_df)
        p_slip = _sigmoid(F.col("log_odds") + F.zeroifnull("offset"))
        with_offsets_df = splittable_join(scored_df, self.teams, ["scrum_team"], "left")
        return with_offsets_df.select(*commitments_df.columns, p_slip.alias("p_slip"))


def predict_slips(
    plan: Plan, updates_df: DataFrame, output: Output, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Fit and save a model on outcomes known ``holdout_days`` ago, then score later commitments."""
    now = moment(log.get_last_reported_at(updates_df))
    cutoff = now - days(holdout_days)
    started_at = F.col("started_at")
    commitments_df = materialize(build_commitment_features(plan, updates_df, now))
    model = SlipModel.fit(
        commitments_df.filter(started_at + days(SPRINT_DAYS) <= cutoff)
    )
    model.save(output)
    holdout_df = commitments_df.filter(started_at > cutoff)
    return model.score(holdout_df).select("id_task", "slipped", "p_slip")


def build_commitment_features(
    plan: Plan, updates_df: DataFrame, now: Column
) -> DataFrame:
    """Return each committed task with its features and the ``slipped`` label.

    The label is null until a full sprint has passed since the task started.
    """
    due_at = F.col("started_at") + days(SPRINT_DAYS)
    slipped = F.when(due_at <= now, F.coalesce(F.col("ended_at") > due_at, F.lit(True)))
    return (
        plan.locate(sprints.get_commitment_times(updates_df))
        .join(build_owner_features(plan), list(OWNER_KEY))
        .withColumns({"slipped": slipped, "log_links": F.log1p("n_links")})
        .select("id_task", "started_at", "slipped", "scrum_team", *_FEATURES)
    )


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=2**12)
    return hasher.transform(df)


def _predict_log_odds(regression: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    log_odds = vector_to_array(F.col("rawPrediction"))[1]
    return regression.transform(_hash_features(df)).select(
        *df.columns, log_odds.alias("log_odds")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
