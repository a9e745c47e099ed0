"""Air temperature estimation per tick, trained on the devices that report it.

Humidity is not a feature: devices with missing temperatures do not report it either, so it would
only improve estimates for rows that need no imputation.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import SENSOR_RANGES
from fleetlake.functions.columns import clamp
from fleetlake.functions.geo import DESTINATION, ORIGIN, fraction_along
from fleetlake.models.features import (
    one_hot_conditions,
    impute_with_indicator,
    weather_per_tick,
    encode_time_of_day,
    assemble_vector,
)

OUTPUT = "estimated"


def examples(weather: DataFrame) -> DataFrame:
    """Return every weather tick with its ``measured`` temperature, which is null if missing or invalid."""
    return weather_per_tick(weather).withColumnRenamed("temperature", "measured")


def _with_features(ticks: DataFrame) -> DataFrame:
    # The route fraction is bounded, which limits the impact of a bad position on the estimate.
    location_features = [
        fraction_along(F.col("place"), ORIGIN, DESTINATION),
        F.isnull("place"),
    ]
    weather_features = [*one_hot_conditions(), *impute_with_indicator("precipitation")]
    return ticks.withColumn(
        "features",
        assemble_vector([*location_features, *weather_features, *encode_time_of_day()]),
    )


def fit(train_df: DataFrame, folder: str) -> None:
    """Fit and save a linear regression, using Huber loss for robustness to thermometers that read high."""
    regression = LinearRegression(
        labelCol="measured", loss="huber", maxIter=40, tol=1e-4
    )
    regression.fit(_with_features(train_df)).save(folder)


def score(ticks: DataFrame, folder: str) -> DataFrame:
    """Add each tick's ``estimated`` temperature."""
    scored = LinearRegressionModel.load(folder).transform(_with_features(ticks))
    return scored.select(
        *ticks.columns,
        clamp(F.col("prediction"), *SENSOR_RANGES["temperature"]).alias(OUTPUT)
    )
