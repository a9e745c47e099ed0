"""Incident risk model: the probability that a tick has an incident report, given speed, weather and time of day."""

from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY
from fleetlake.functions.columns import is_incident, measured
from fleetlake.models.features import (
    one_hot_conditions,
    impute_with_indicator,
    weather_per_tick,
    encode_time_of_day,
    assemble_vector,
)
from fleetlake.operators.points import max_speed_per_tick, filter_valid_ticks

OUTPUT = "risk"

# Risk is not linear in speed, so speed is binned and each bin gets its own coefficient.
_SPEED_BANDS_KMH = (-1, 0, 10, 20, 30, 45, 70, 100, 250)


def examples(emergency: DataFrame, vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each emergency tick with its ``label``, joined to speed and weather where available."""
    label = F.max(F.when(is_incident(), 1).otherwise(0)).alias("label")
    return (
        filter_valid_ticks(emergency)
        .groupBy(*TICK_KEY)
        .agg(label)
        .join(
            max_speed_per_tick(vehicle.withColumn("speed", measured("speed"))),
            list(TICK_KEY),
            "left",
        )
        .join(
            weather_per_tick(weather).select(
                *TICK_KEY, "condition", "precipitation", "windSpeed"
            ),
            list(TICK_KEY),
            "left",
        )
    )


def _with_features(ticks: DataFrame) -> DataFrame:
    speed = F.col("speed")
    speed_bins = [
        (speed > low) & (speed <= high) for low, high in pairwise(_SPEED_BANDS_KMH)
    ]
    weather_features = [
        *one_hot_conditions(),
        *impute_with_indicator("precipitation"),
        *impute_with_indicator("windSpeed"),
    ]
    return ticks.withColumn(
        "features",
        assemble_vector([*speed_bins, *weather_features, *encode_time_of_day()]),
    )


def fit(train_df: DataFrame, folder: str) -> None:
    """Fit and save a logistic regression on ``label``, even if the training data contains only one class."""
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=25, tol=1e-4
    )
    labelled = _with_features(train_df).withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    regression.fit(labelled).save(folder)


def score(ticks: DataFrame, folder: str) -> DataFrame:
    """Add each tick's ``risk``, a probability from 0 to 1."""
    scored = LogisticRegressionModel.load(folder).transform(_with_features(ticks))
    return scored.select(
        *ticks.columns, vector_to_array(F.col("probability"))[1].alias(OUTPUT)
    )
