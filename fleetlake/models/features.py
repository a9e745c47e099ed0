"""Feature engineering shared across models. Assembled features are numeric and never null."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY, WEATHER_CONDITIONS
from fleetlake.functions.clock import DAY_S
from fleetlake.functions.columns import normalize_category, measured
from fleetlake.functions.geo import with_position
from fleetlake.operators.points import filter_valid_ticks

_CONDITIONS = [name.lower() for name in WEATHER_CONDITIONS]


def weather_per_tick(weather: DataFrame) -> DataFrame:
    """Return each tick's position, ``condition`` and sensor values, ignoring error codes and invalid conditions."""
    condition = normalize_category("weatherCondition")
    sensors = ("temperature", "precipitation", "windSpeed", "airQualityIndex")
    return (
        with_position(filter_valid_ticks(weather))
        .groupBy(*TICK_KEY)
        .agg(
            F.min(F.when(condition.isin(_CONDITIONS), condition)).alias("condition"),
            F.min(F.when(F.isnotnull("lat"), F.struct("lat", "lon"))).alias("place"),
            *(F.max(measured(sensor)).alias(sensor) for sensor in sensors),
        )
    )


def assemble_vector(features: Sequence[Column]) -> Column:
    """Assemble the features into a vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(
            *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
        )
    )


def impute_with_indicator(col_name: str) -> list[Column]:
    """Return a column and its missing-value indicator. ``assemble_vector`` fills the nulls."""
    return [F.col(col_name), F.isnull(col_name)]


def one_hot_conditions() -> list[Column]:
    """One-hot encode the weather ``condition``."""
    return [F.col("condition") == name for name in _CONDITIONS]


def encode_time_of_day(time_col: str = "timestamp", waves: int = 2) -> list[Column]:
    """Encode the time of day as ``waves`` sine and cosine harmonics, so it is continuous across midnight."""
    angle = F.pmod(F.unix_seconds(time_col), F.lit(DAY_S)) * (2 * math.pi / DAY_S)
    return [
        trig_fn(angle * harmonic)
        for harmonic in range(1, waves + 1)
        for trig_fn in (F.sin, F.cos)
    ]
