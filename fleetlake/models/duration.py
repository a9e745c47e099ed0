"""Trip duration prediction from start time, start location and end location."""

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import is_weekend
from fleetlake.functions.geo import (
    DESTINATION,
    ORIGIN,
    distance_km,
    fraction_along,
    interpolate_point,
)
from fleetlake.models.features import encode_time_of_day, assemble_vector
from fleetlake.operators.trips import get_trip_endpoints

OUTPUT = "predicted_minutes"


def examples(
    vehicle: DataFrame, minutes_range: tuple[float, float] = (5, 360)
) -> DataFrame:
    """Return trips within ``minutes_range``, excluding those too short or too long to be a single drive."""
    return get_trip_endpoints(vehicle).filter(F.col("minutes").between(*minutes_range))


def _with_features(trips: DataFrame) -> DataFrame:
    endpoints = [F.col("first"), F.col("last")]
    # Travel along the main route is faster than travel to or from it.
    route_fractions = [
        fraction_along(point, ORIGIN, DESTINATION) for point in endpoints
    ]
    off_route_km = [
        distance_km(point, interpolate_point(ORIGIN, DESTINATION, frac))
        for point, frac in zip(endpoints, route_fractions)
    ]
    features = [
        distance_km(*endpoints),
        F.abs(route_fractions[1] - route_fractions[0]),
        off_route_km[0] + off_route_km[1],
        F.abs(off_route_km[1] - off_route_km[0]),
        is_weekend("start_time"),
        *encode_time_of_day("start_time", waves=3),
    ]
    return trips.withColumn("features", assemble_vector(features))


def fit(train_df: DataFrame, folder: str) -> None:
    """Fit and save a random forest on log duration, so that short and long trips carry similar weight."""
    forest = RandomForestRegressor(
        numTrees=30,
        maxDepth=7,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.6",
        seed=1,
    )
    forest.fit(_with_features(train_df).withColumn("label", F.log("minutes"))).save(
        folder
    )


def score(trips: DataFrame, folder: str) -> DataFrame:
    """Add each trip's ``predicted_minutes``."""
    scored = RandomForestRegressionModel.load(folder).transform(_with_features(trips))
    return scored.select(*trips.columns, F.exp("prediction").alias(OUTPUT))
