"""Hourly forecasts of vehicle counts per zone.

A forecast is the product of the zone's mean level, a fleet-wide seasonal factor for the hour and day
type (weekday or weekend), and a zone-specific adjustment. Both factors shrink towards 1 for small counts.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import HOUR_S, is_weekend, seconds_between, utc_hour
from fleetlake.functions.geo import grid_cell_columns, point_from_columns
from fleetlake.operators.points import positions
from fleetlake.workspace import materialize

ZONE_KEY = ["zone_y", "zone_x"]
_TIME_SLOT_KEY = ["weekend", "hour_of_day"]

# Smoothing pseudo-counts: the expected vehicle count at which a factor is shrunk halfway towards 1.
_FLEET_CAUTION, _ZONE_CAUTION = 10, 60


def _smoothed_ratio(observed: Column, expected: Column, pseudo_count: float) -> Column:
    return (observed + pseudo_count) / (expected + pseudo_count)


def hourly_forecast(
    vehicle: DataFrame,
    start: datetime,
    horizon_hours: int = 48,
    history_hours: int = 120,
    zone_deg: float = 0.25,
) -> DataFrame:
    """Return the ``forecast`` and the ``vehicles`` observed so far, per zone and hour from ``start`` onwards.

    Covers the zones seen before ``start``. Forecasts use only the ``history_hours`` before ``start``.
    """
    hour, vehicles = F.col("hour"), F.col("vehicles")
    hours_from_start = F.floor(seconds_between(F.lit(start), "timestamp") / HOUR_S)
    counts = materialize(
        positions(vehicle)
        .groupBy(
            *grid_cell_columns(point_from_columns(), zone_deg, ZONE_KEY),
            hours_from_start.alias("hour")
        )
        .agg(F.count_distinct("deviceId").alias("vehicles"))
    )
    is_history = hour < 0
    slot_window = Window.partitionBy(*ZONE_KEY, *_TIME_SLOT_KEY)
    grid = (
        counts.filter(is_history)
        .select(*ZONE_KEY)
        .distinct()
        .withColumn(
            "hour",
            F.explode(
                F.sequence(F.lit(-history_hours).cast("long"), F.lit(horizon_hours - 1))
            ),
        )
        .join(counts, [*ZONE_KEY, "hour"], "left")
        .fillna({"vehicles": 0})
        .withColumn(
            "hour_start",
            F.timestamp_seconds(F.unix_seconds(F.lit(start)) + hour * HOUR_S),
        )
        .withColumns(
            {"weekend": is_weekend("hour_start"), "hour_of_day": utc_hour("hour_start")}
        )
        .withColumn(
            "level",
            F.avg(F.when(is_history, vehicles)).over(Window.partitionBy(*ZONE_KEY)),
        )
    )
    observed, expected = (
        F.sum(F.when(is_history, value).otherwise(0))
        for value in (vehicles, F.col("level"))
    )
    seasonality = grid.groupBy(*_TIME_SLOT_KEY).agg(
        _smoothed_ratio(observed, expected, _FLEET_CAUTION).alias("rhythm")
    )
    zone_factor = _smoothed_ratio(
        observed.over(slot_window),
        expected.over(slot_window) * F.col("rhythm"),
        _ZONE_CAUTION,
    )
    forecast = F.col("level") * F.col("rhythm") * zone_factor
    forecasts = grid.join(seasonality, _TIME_SLOT_KEY).withColumn("forecast", forecast)
    return forecasts.filter(~is_history).select(
        *ZONE_KEY, "hour_start", vehicles, "forecast"
    )
