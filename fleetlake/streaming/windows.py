"""Streaming aggregations over event-time windows. In append mode each window is emitted once, when it closes.

Rows are filtered before the watermark is defined, so only rows used by an aggregation advance its watermark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import is_active, is_incident, is_moving
from fleetlake.functions.geo import (
    CELL,
    CELL_DEG,
    grid_cell_columns,
    point_from_columns,
    filter_valid_positions,
)
from fleetlake.operators.points import positions
from fleetlake.operators.sketches import device_sketch
from fleetlake.streaming.running import with_shifted_event_time, unshift_event_time


def _aggregate_by_window(
    df: DataFrame, window: Column, keys: list[Column | str], *agg_exprs: Column
) -> DataFrame:
    windowed_df = (
        with_shifted_event_time(df.filter(F.isnotnull("timestamp")))
        .groupBy(window, *keys)
        .agg(*agg_exprs)
    )
    return windowed_df.select(
        unshift_event_time("window.start").alias("window_start"), "*"
    ).drop("window")


def weather_windows(weather: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Compute reading counts, means and maximums of the raw values per window and weather condition."""
    return _aggregate_by_window(
        weather,
        F.window("timestamp", size),
        ["weatherCondition"],
        F.count("*").alias("readings"),
        F.avg("temperature").alias("mean_temperature"),
        F.avg("precipitation").alias("mean_precipitation"),
        F.max("windSpeed").alias("top_wind"),
        F.max("airQualityIndex").alias("top_aqi"),
    )


def incident_counts(emergency: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Count total, active and resolved incident reports per window and type."""
    return _aggregate_by_window(
        emergency.filter(is_incident()),
        F.window("timestamp", size),
        ["type"],
        F.count("*").alias("reports"),
        F.count_if(is_active()).alias("active"),
        F.count_if(F.col("status") == "Resolved").alias("resolved"),
    )


def sliding_density(
    vehicle: DataFrame,
    size: str = "15 minutes",
    slide: str = "5 minutes",
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Compute reading count, mean speed and approximate distinct vehicles per sliding window and grid cell."""
    return _aggregate_by_window(
        positions(vehicle),
        F.window("timestamp", size, slide),
        grid_cell_columns(point_from_columns(), cell_deg),
        F.count("*").alias("readings"),
        F.avg("speed").alias("mean_speed"),
        F.hll_sketch_estimate(device_sketch()).alias("vehicles"),
    )


def _moving_speeds(vehicle: DataFrame, cell_deg: float) -> DataFrame:
    moving_df = filter_valid_positions(
        vehicle.filter(F.isnotnull("timestamp") & is_moving())
    )
    return moving_df.select(
        *grid_cell_columns(point_from_columns(), cell_deg), "timestamp", "speed"
    )


def usual_speeds(history_df: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Compute each cell's baseline ``usual_speed``: the mean speed of moving vehicles in a landed table."""
    return (
        _moving_speeds(history_df, cell_deg)
        .groupBy(*CELL)
        .agg(F.avg("speed").alias("usual_speed"))
    )


def congestion_alerts(
    vehicle: DataFrame,
    baseline_df: DataFrame,
    threshold_ratio: float = 0.7,
    min_readings: int = 3,
    size: str = "5 minutes",
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Return the windows and cells whose mean speed is below ``threshold_ratio`` times their ``usual_speeds`` baseline."""
    windowed_df = _aggregate_by_window(
        _moving_speeds(vehicle, cell_deg),
        F.window("timestamp", size),
        list(CELL),
        F.count("*").alias("readings"),
        F.avg("speed").alias("mean_speed"),
    )
    is_slow = F.col("mean_speed") < threshold_ratio * F.col("usual_speed")
    alerts_df = (
        windowed_df.filter(F.col("readings") >= min_readings)
        .join(baseline_df, list(CELL))
        .filter(is_slow)
    )
    return alerts_df.select(*windowed_df.columns, "usual_speed")
