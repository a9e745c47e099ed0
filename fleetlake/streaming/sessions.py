"""Streaming jobs that detect device inactivity: completed trips and silent-device alerts.

Both jobs use Spark's session windows, which are closed by the watermark alone and keep only a few
aggregates per open session. State stays bounded even for an always-active id shared by many vehicles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY, TRIP_GAP_S
from fleetlake.functions.clock import MICROS_PER_SECOND, seconds_between, add_seconds
from fleetlake.functions.geo import distance_km
from fleetlake.operators.points import (
    POINT_COLUMNS,
    POINT_ORDER,
    is_plausible_hop,
    positions,
    filter_valid_ticks,
)
from fleetlake.streaming.running import LATENESS_S

# Watermarks have millisecond precision. Scaling event time by this factor gives microsecond precision.
_TIME_SCALE_FACTOR = 1_000
# Range that scaled event time can represent, in epoch seconds: the last day of 1899 to the year 2188.
_CLOCK_START_S = -2_209_075_200
_CLOCK_END_S = 6_900_000_000
# Points are sorted within micro-windows of this duration.
_MICRO_WINDOW_S = 0.01


def _with_scaled_event_time(df: DataFrame) -> DataFrame:
    """Add ``clock``, the scaled and watermarked event time, clamped to the representable range."""
    start, end = (
        F.lit(seconds * MICROS_PER_SECOND) for seconds in (_CLOCK_START_S, _CLOCK_END_S)
    )
    scaled_time = F.timestamp_micros(
        (F.least(F.greatest(F.unix_micros("timestamp"), start), end) - start)
        * _TIME_SCALE_FACTOR
    )
    # A tick exactly at the session end still extends the session, so the watermark must pass that end.
    return df.withColumn("clock", scaled_time).withWatermark(
        "clock", f"{_scaled_interval(LATENESS_S)} 1 millisecond"
    )


def _scaled_interval(seconds: float) -> str:
    return f"{round(seconds * _TIME_SCALE_FACTOR)} seconds"


def silent_device_alerts(vehicle: DataFrame, silence_s: int = TRIP_GAP_S) -> DataFrame:
    """Emit an alert when a device last seen moving sends no ticks for more than ``silence_s`` seconds."""
    return (
        _with_scaled_event_time(filter_valid_ticks(vehicle).select(*TICK_KEY, "speed"))
        .groupBy("deviceId", F.session_window("clock", _scaled_interval(silence_s)))
        .agg(F.max(F.struct("timestamp", "speed")).alias("last"))
        .filter(F.col("last.speed") > 0)
        .select(
            "deviceId",
            F.col("last.timestamp").alias("last_seen"),
            F.col("last.speed").alias("last_speed"),
            add_seconds("last.timestamp", silence_s).alias("due_at"),
        )
    )


def finished_trips(vehicle: DataFrame) -> DataFrame:
    """Emit each trip with its point count and distance driven, as soon as its session window closes.

    Computing distance requires ordered points. Points are sorted per micro-window, and micro-window
    summaries per trip-gap period, so a whole trip's points are never held in state at once.
    """
    points_df = _with_scaled_event_time(positions(vehicle).select(*POINT_COLUMNS))
    # Tick rows define the session bounds. A period aggregate is timestamped at its period end, which
    # falls inside the trip's session, so it adds its totals without extending the session.
    combined_df = points_df.select(*TICK_KEY, "clock").unionByName(
        _aggregate_gap_periods(_aggregate_micro_windows(points_df)),
        allowMissingColumns=True,
    )
    is_tick = F.isnull("points")
    gap = F.make_interval(
        secs=F.when(is_tick, TRIP_GAP_S * _TIME_SCALE_FACTOR).otherwise(1e-6)
    )
    tick_time = F.when(is_tick, F.col("timestamp"))
    return (
        combined_df.groupBy("deviceId", F.session_window("clock", gap))
        .agg(
            F.min(tick_time).alias("start_time"),
            F.max(tick_time).alias("end_time"),
            F.sum("points").alias("points"),
            F.sum("distance_km").alias("distance_km"),
        )
        .filter(F.isnotnull("points") & F.isnotnull("start_time"))
        .drop("session_window")
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _hops_km(starts: Column, ends: Column) -> Column:
    """Sum the distances of the plausible hops between corresponding points in ``starts`` and ``ends``."""

    def plausible_hop_km(start: Column, end: Column) -> Column:
        km = distance_km(start, end)
        return F.when(
            is_plausible_hop(km, seconds_between(start.timestamp, end.timestamp)), km
        ).otherwise(0.0)

    return _array_sum(F.zip_with(starts, ends, plausible_hop_km))


def _aggregate_micro_windows(points_df: DataFrame) -> DataFrame:
    """Summarize each device's closed micro-windows as ``moment``: first and last point, point count and distance."""
    sorted_points = F.col("line")
    summary = F.struct(
        F.element_at(sorted_points, 1).alias("first"),
        F.element_at(sorted_points, -1).alias("last"),
        F.size(sorted_points).alias("points"),
        _hops_km(
            F.slice(sorted_points, 1, F.size(sorted_points) - 1),
            F.slice(sorted_points, 2, F.size(sorted_points)),
        ).alias("km"),
    )
    return (
        points_df.groupBy(
            "deviceId", F.window("clock", _scaled_interval(_MICRO_WINDOW_S))
        )
        .agg(F.sort_array(F.collect_set(F.struct(*POINT_ORDER))).alias("line"))
        .select(
            "deviceId", F.window_time("window").alias("clock"), summary.alias("moment")
        )
    )


def _aggregate_gap_periods(micro_windows_df: DataFrame) -> DataFrame:
    """Count ``points`` and sum the ``distance_km`` of the hops ending at them, per device and trip-gap period.

    Each sliding window also covers the previous period, but keeps only its last point, as the start
    of the first hop.
    """
    current_summaries = F.col("own")
    summary = F.col("moment")
    is_current_period = F.col("clock") >= add_seconds(
        "window.start", TRIP_GAP_S * _TIME_SCALE_FACTOR
    )
    periods_df = (
        micro_windows_df.select(
            "*",
            F.window(
                "clock", _scaled_interval(2 * TRIP_GAP_S), _scaled_interval(TRIP_GAP_S)
            ),
        )
        .groupBy("deviceId", "window")
        .agg(
            F.sort_array(F.collect_list(F.when(is_current_period, summary))).alias(
                "own"
            ),
            F.max(F.when(~is_current_period, summary["last"])).alias("before"),
        )
    )
    between_windows_km = _hops_km(
        F.concat(F.array("before"), current_summaries["last"]),
        current_summaries["first"],
    )
    return periods_df.filter(F.size(current_summaries) > 0).select(
        "deviceId",
        F.window_time("window").alias("clock"),
        _array_sum(current_summaries["points"]).cast("long").alias("points"),
        (_array_sum(current_summaries["km"]) + between_windows_km).alias("distance_km"),
    )
