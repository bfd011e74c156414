"""Predict the probability that a request is filled at its price floor."""

import uuid
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorwright.functions.prices import clamp
from floorwright.models.price_levels import (
    DEFAULT_HOLDOUT_START,
    PriceLevels,
    is_held_out,
)
from floorwright.operators.requests import (
    applied_floor,
    deduplicate_requests,
    is_paid,
    market_country,
)
from floorwright.operators.rows import create_single_row_df
from floorwright.rules import IMPRESSIONS_PER_CPM
from floorwright.schemas import FEED
from floorwright.sinks.tables import Table
from floorwright.sources.inputs import InputTables
from floorwright.workspace import materialize, materialize_all, new_shared_path

_MAX_PRESSURE = 4
_PRESSURE_STEP = 0.01
_MIN_PROBABILITY = 1e-3


class FillModel:
    """A logistic regression on ``pressure``, the log ratio of a request's floor to its market's typical price.

    Requests are pre-aggregated by rounded pressure and label, so training iterates over only a few hundred weighted
    rows regardless of the size of the request log.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._levels = PriceLevels(spark, folder)
        self._folder = folder
        self._latest_classifier = Table(spark, f"{folder}/latest_classifier")

    def fit(self, requests: DataFrame) -> "FillModel":
        """Train and save the model. ``requests`` must have the market columns, ``floor_cpm`` and ``revenue``."""
        self._levels.fit(requests.filter(is_paid()))
        pressure = (F.rint(F.col("pressure") / _PRESSURE_STEP) * _PRESSURE_STEP).alias(
            "pressure"
        )
        label_counts = (
            self._with_pressure(requests)
            .groupBy(pressure, is_paid().cast("int").alias("label"))
            .count()
        )
        # Add one pseudo-count per label, both with and without a floor, to keep the fit finite on sparse data.
        prior = self._spark.sql(
            "VALUES (0D, 0, 1), (0D, 1, 1), (NULL, 0, 1), (NULL, 1, 1)"
        )
        training = (
            materialize(label_counts.union(prior))
            .coalesce(1)
            .withColumn("features", _build_features())
        )
        model_name = f"classifier-{uuid.uuid4().hex}"
        LogisticRegression(weightCol="count", regParam=1e-3).fit(training).save(
            f"{self._folder}/{model_name}"
        )
        self._latest_classifier.replace(
            create_single_row_df(self._spark, name=model_name)
        )
        return self

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add ``paid_probability`` to ``requests``, using only the market columns and ``floor_cpm``."""
        classifier = LogisticRegressionModel.load(
            f"{self._folder}/{self._latest_classifier.read().first().name}"
        )
        scored = classifier.transform(
            self._with_pressure(requests).withColumn("features", _build_features())
        )
        probability = clamp(
            vector_to_array("probability")[1], _MIN_PROBABILITY, 1 - _MIN_PROBABILITY
        )
        return scored.select(*requests.columns, probability.alias("paid_probability"))

    def _with_pressure(self, requests: DataFrame) -> DataFrame:
        log_ratio = (
            F.ln(applied_floor()) - F.ln(F.lit(IMPRESSIONS_PER_CPM)) - F.col("level")
        )
        pressure = F.when(
            applied_floor().isNotNull(), clamp(log_ratio, -_MAX_PRESSURE, _MAX_PRESSURE)
        )
        return self._levels.beside(requests).withColumn("pressure", pressure)


def fill_probability_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hold_out_from: datetime = DEFAULT_HOLDOUT_START,
) -> DataFrame:
    """Train the fill model on requests before ``hold_out_from``, save it, and score the holdout requests."""
    model_dir = f"{output or new_shared_path(spark, 'fill-model')}/fill_model"
    requests = InputTables(spark, data_dir).requests
    in_holdout = is_held_out(hold_out_from)
    columns = [*FEED, market_country(), "floor_cpm", "revenue"]
    training, holdout = materialize_all(
        deduplicate_requests(requests.filter(~in_holdout), *columns),
        deduplicate_requests(requests.filter(in_holdout), *columns),
    )
    FillModel(spark, model_dir).fit(training)
    scored = FillModel(spark, model_dir).predict(holdout)
    return scored.select("request_id", is_paid().alias("paid"), "paid_probability")


def _build_features() -> Column:
    """Build the feature vector: a has-floor indicator and a piecewise-linear encoding of ``pressure``.

    The three segments cover floors far below, just below and above the typical price.
    """
    pressure = F.zeroifnull("pressure")
    has_floor = F.col("pressure").isNotNull().cast("double")
    segments = [
        F.least(pressure + 1, F.lit(0.0)),
        clamp(pressure, -1.0, 0.0),
        F.greatest(pressure, F.lit(0.0)),
    ]
    return array_to_vector(F.array(has_floor, *segments))
