"""Predict the probability that an app open converts to a trip request.

A logistic regression scores the vehicle offers shown to the passenger. A per-cell effect then
adjusts the log odds based on the cell's observed conversions, with stronger shrinkage towards zero
for cells that have fewer app opens.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    try_variant_get,
)

from hailgrid.functions import s2
from hailgrid.functions.columns import finite_or_null, zero_if_null, sum_columns
from hailgrid.operators import decode, passengers
from hailgrid.operators.skew import join_skewed
from hailgrid.schemas import TRIP
from hailgrid.session import truncate_lineage
from hailgrid.sinks.table import Table

FEATURES = ("has_offer", "offers", "best_eta")

# Prior standard deviation of the feature coefficients and cell effects, in log odds.
EXPECTED_EFFECT = 0.25

_EFFECT_KEY = ["cell", "kind"]
_EFFECT_SCHEMA = "cell bigint, kind string, effect double"


def with_features(opens_df: DataFrame) -> DataFrame:
    """Add `cell` and the `FEATURES` columns to decoded app opens, using only the message itself."""
    offers = try_variant_get(
        "members.body.availableDrivers", "$", "array<struct<eta: double>>"
    )
    offer_count = zero_if_null(array_size(offers))
    best_eta_minutes = greatest(
        F.round(finite_or_null(array_min(offers["eta"])) / 60, 1), lit(0)
    )
    return s2.with_cell(opens_df).withColumns(
        {
            # By far the strongest signal, scaled up so that regularization barely affects it.
            "has_offer": 10 * (offer_count > 0).cast("double"),
            "offers": log1p(offer_count),
            "best_eta": log1p(best_eta_minutes),
        }
    )


def build_training_examples(decoded_df: DataFrame) -> DataFrame:
    """Return distinct counted app opens that have a sender, with features and a `converted` label."""
    is_trip = col("stream") == TRIP
    identified_df = decode.filter_valid_events(decoded_df).filter(
        "sender_id IS NOT NULL"
    )
    relevant_df = identified_df.filter(is_trip | decode.is_counted())
    event_columns = (
        "stream",
        "message_id",
        "sender_id",
        "publish_time",
        "event_time",
        *_EFFECT_KEY,
    )
    events_df = truncate_lineage(
        with_features(relevant_df).select(*event_columns, *FEATURES).distinct()
    )
    matched_df = passengers.with_next_trip(
        events_df.filter(~is_trip), events_df.filter(is_trip)
    )
    return matched_df.withColumn("converted", isnotnull("trip_message_id"))


@dataclass(frozen=True)
class ConversionModel:
    """A fitted logistic `regression` and a log-odds `effect` per cell and kind of app open."""

    regression: PipelineModel
    cell_effects: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame) -> Self:
        """Fit on `build_training_examples` output, pre-aggregated so it is scanned only once."""
        label = col("converted").cast("double").alias("label")
        counts_df = truncate_lineage(
            training_df.groupBy(*_EFFECT_KEY, *FEATURES, label).count()
        )
        regression = _fit_regression(
            counts_df.groupBy(*FEATURES, "label").agg(*sum_columns("count"))
        )
        # Take one Newton step from an effect of 0, with the same L2 penalty as the features.
        probability = _sigmoid(col("log_odds"))
        weight = col("count")
        gradient = F.sum(weight * (col("label") - probability))
        precision = (
            F.sum(weight * probability * (1 - probability)) + EXPECTED_EFFECT**-2
        )
        cell_groups = _with_log_odds(regression, counts_df).groupBy(*_EFFECT_KEY)
        return cls(
            regression,
            truncate_lineage(cell_groups.agg((gradient / precision).alias("effect"))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        effects_df = Table(spark, f"{path}/cells", _EFFECT_SCHEMA).read()
        return cls(PipelineModel.load(f"{path}/regression"), effects_df)

    def save(self, path: str) -> None:
        """Save the model to `path`, which must not already contain a model."""
        self.regression.save(f"{path}/regression")
        spark = self.cell_effects.sparkSession
        Table(spark, f"{path}/cells", _EFFECT_SCHEMA).replace(self.cell_effects)

    def score(self, opens_df: DataFrame) -> DataFrame:
        """Add the conversion `probability` to app opens that already have feature columns."""
        scored_df = _with_log_odds(self.regression, opens_df)
        probability = _sigmoid(col("log_odds") + zero_if_null("effect")).alias(
            "probability"
        )
        joined_df = join_skewed(scored_df, self.cell_effects, _EFFECT_KEY, "left")
        return joined_df.select(*opens_df.columns, probability)


def _fit_regression(counts_df: DataFrame) -> PipelineModel:
    """Fit the regression, adding an all-zero example per class to handle empty or one-class input."""
    pseudo_examples_df = counts_df.sparkSession.range(2, numPartitions=1).select(
        *(lit(0.0) for _ in FEATURES), col("id").cast("double"), lit(1)
    )
    weighted_df = truncate_lineage(counts_df.union(pseudo_examples_df))
    reg_param = 1 / (EXPECTED_EFFECT**2 * weighted_df.agg(F.sum("count")).first()[0])
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, tol=1e-5
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_df)


def _with_log_odds(regression: PipelineModel, opens_df: DataFrame) -> DataFrame:
    log_odds = vector_to_array(col("rawPrediction"))[1].alias("log_odds")
    return regression.transform(opens_df).select(*opens_df.columns, log_odds)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
