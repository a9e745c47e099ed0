"""Weather and air quality jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import VEHICLE, WEATHER
from fleetlake.operators import environment
from fleetlake.sources.tables import landed


def speed_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean fleet speed per weather condition."""
    return environment.speed_by_weather(
        landed(spark, data_dir, VEHICLE), landed(spark, data_dir, WEATHER)
    )


def environment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weather and air quality readings by hour and grid cell."""
    return environment.environment_grid(landed(spark, data_dir, WEATHER))


def nearby_temperature_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each vehicle position to the latest temperature in its grid cell, with a 15-minute lookback."""
    return environment.join_nearby_temperature(
        landed(spark, data_dir, VEHICLE), landed(spark, data_dir, WEATHER)
    )


def air_quality_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily air pollution exposure and peak 15-minute rolling average AQI."""
    return environment.air_quality_exposure(landed(spark, data_dir, WEATHER))
