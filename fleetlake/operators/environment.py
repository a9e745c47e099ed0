"""Weather and air quality metrics from on-board sensors, and their effect on driving."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY, TRIP_GAP_S, WEATHER_CONDITIONS
from fleetlake.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    period_start,
    seconds_between,
    utc_date,
)
from fleetlake.functions.columns import measured
from fleetlake.functions.geo import (
    CELL,
    CELL_DEG,
    grid_cell_columns,
    point_from_columns,
    filter_valid_positions,
)
from fleetlake.operators.points import (
    POINT_COLUMNS,
    points,
    max_speed_per_tick,
    filter_valid_ticks,
)
from fleetlake.operators.sequences import (
    slice_with_overlap,
    slice_window,
    drop_overlap_rows,
)


def tick_conditions(weather: DataFrame) -> DataFrame:
    """Return the distinct pairs of tick and ``weatherCondition``."""
    return filter_valid_ticks(weather).select(*TICK_KEY, "weatherCondition").distinct()


def speed_by_weather(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute tick count, vehicle count and mean speed per raw, unnormalized ``weatherCondition``."""
    return (
        max_speed_per_tick(vehicle)
        .join(tick_conditions(weather), list(TICK_KEY))
        .groupBy("weatherCondition")
        .agg(
            F.count("*").alias("ticks"),
            F.count_distinct("deviceId").alias("vehicles"),
            F.avg("speed").alias("mean_speed"),
        )
    )


def environment_grid(weather: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Aggregate weather and air quality per hour and grid cell, including the previous hour's AQI."""
    # Counts are negated so that the most frequent condition sorts first, with ties broken by name.
    top_condition = F.least(
        *(
            F.struct(
                (-F.count_if(F.col("weatherCondition") == name)).alias("votes"),
                F.lit(name).alias("condition"),
            )
            for name in WEATHER_CONDITIONS
        )
    )
    hourly_stats = (
        filter_valid_positions(weather.filter(F.isnotnull("timestamp")).distinct())
        .groupBy(
            period_start("timestamp", HOUR_S).alias("hour_start"),
            *grid_cell_columns(point_from_columns(), cell_deg)
        )
        .agg(
            F.count("*").alias("readings"),
            F.when(top_condition.votes != 0, top_condition.condition).alias(
                "main_condition"
            ),
            F.avg(measured("precipitation")).alias("mean_precipitation"),
            F.max(measured("windSpeed")).alias("top_wind"),
            F.avg(measured("airQualityIndex")).alias("mean_aqi"),
        )
    )
    prev_hour_window = (
        Window.partitionBy(*CELL)
        .orderBy(F.unix_seconds("hour_start"))
        .rangeBetween(-HOUR_S, -HOUR_S)
    )
    return hourly_stats.withColumn(
        "previous_aqi", F.max("mean_aqi").over(prev_hour_window)
    )


def join_nearby_temperature(
    vehicle: DataFrame,
    weather: DataFrame,
    max_age_s: int = 900,
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Join each point to the latest temperature from any device in its cell, if at most ``max_age_s`` old.

    This as-of join avoids generating candidate pairs: points and measurements are unioned and sorted
    by cell and time, then measurements are forward-filled.
    """
    min_reading = F.struct(
        F.col("timestamp").alias("measured_at"),
        F.min("temperature").alias("temperature"),
    )
    measurements = (
        filter_valid_positions(
            weather.filter(
                F.isnotnull("timestamp") & measured("temperature").isNotNull()
            )
        )
        .groupBy(*grid_cell_columns(point_from_columns(), cell_deg), "timestamp")
        .agg(min_reading.alias("reading"))
    )
    query_points = slice_with_overlap(
        points(vehicle).select(
            *POINT_COLUMNS, *grid_cell_columns(point_from_columns(), cell_deg)
        )
    )
    combined = query_points.unionByName(
        slice_with_overlap(measurements, before_s=max_age_s), allowMissingColumns=True
    )
    is_point = F.isnotnull("deviceId")
    ffill_window = slice_window(["timestamp", is_point], CELL).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_recent = seconds_between("reading.measured_at", "timestamp") <= max_age_s
    return (
        combined.withColumn(
            "reading", F.last("reading", ignorenulls=True).over(ffill_window)
        )
        .filter(is_point)
        .withColumn("reading", F.when(is_recent, F.col("reading")))
        .select(*POINT_COLUMNS, "reading.*")
    )


def air_quality_exposure(
    weather: DataFrame, unhealthy_threshold: float = 150
) -> DataFrame:
    """Compute time-weighted AQI, unhealthy exposure time and peak 15-minute mean AQI per device and day.

    A reading's duration is the time until the device's next reading, or zero if the trip ends first.
    """
    peak_window_s = 900
    readings = (
        filter_valid_ticks(weather)
        .filter(measured("airQualityIndex").isNotNull())
        .groupBy(*TICK_KEY)
        .agg(F.max("airQualityIndex").alias("aqi"))
    )
    aqi, duration_s = F.col("aqi"), F.col("lasts_s")
    time_window = slice_window(["micros"])
    # Spark recomputes a sliding frame's sum for every row. Subtracting two running sums makes the
    # cost independent of the number of readings in the frame.
    running_window = time_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expired_window = time_window.rangeBetween(
        Window.unboundedPreceding, -peak_window_s * MICROS_PER_SECOND - 1
    )
    rolling_sum = F.sum(aqi).over(running_window) - F.coalesce(
        F.sum(aqi).over(expired_window), F.lit(0.0)
    )
    rolling_count = F.count(aqi).over(running_window) - F.count(aqi).over(
        expired_window
    )
    windowed_readings = (
        slice_with_overlap(readings, before_s=peak_window_s, after_s=TRIP_GAP_S)
        .withColumn("micros", F.unix_micros("timestamp"))
        .withColumns(
            {
                "recent_aqi": rolling_sum / rolling_count,
                "lasts_s": seconds_between(
                    "timestamp", F.lead("timestamp").over(time_window)
                ),
            }
        )
    )
    return (
        drop_overlap_rows(windowed_readings)
        .withColumn(
            "lasts_s", F.when(duration_s <= TRIP_GAP_S, duration_s).otherwise(0.0)
        )
        .groupBy("deviceId", utc_date().alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(duration_s).alias("exposed_s"),
            F.try_divide(F.sum(aqi * duration_s), F.sum(duration_s)).alias(
                "weighted_aqi"
            ),
            F.sum(F.when(aqi > unhealthy_threshold, duration_s).otherwise(0.0)).alias(
                "unhealthy_s"
            ),
            F.max("recent_aqi").alias("peak_15min_aqi"),
        )
    )
