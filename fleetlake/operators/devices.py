"""Device health checks for clocks, GPS receivers, compasses, thermometers, cameras and shared ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.feeds import COMPASS_POINTS, MAX_SPEED_KMH, TICK_KEY
from fleetlake.functions.clock import DAY_S, HOUR_S, period_index, seconds_between
from fleetlake.functions.columns import measured
from fleetlake.functions.geo import (
    CELL,
    angle_between,
    bearing_deg,
    grid_cell_columns,
    distance_km,
    point_from_columns,
)
from fleetlake.operators.points import (
    POINT_COLUMNS,
    POINT_ORDER,
    points,
    positions,
    max_speed_per_tick,
    filter_valid_ticks,
    with_hops,
)
from fleetlake.operators.sequences import aggregate_runs, with_neighbours


def find_reporting_gaps(records: DataFrame, max_gap_s: int = 60) -> DataFrame:
    """Find gaps of more than ``max_gap_s`` seconds between consecutive ticks of a device.

    Such a gap cannot fall within one time bucket of ``max_gap_s`` seconds, so each bucket is pre-aggregated
    to its first and last tick. This limits skew: even a hot key adds only one row per bucket to its window.
    """
    buckets = filter_valid_ticks(records).groupBy(
        "deviceId", period_index("timestamp", max_gap_s)
    )
    return (
        buckets.agg(
            F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last_tick")
        )
        .withColumn(
            "gap_start",
            F.lag("last_tick").over(Window.partitionBy("deviceId").orderBy("gap_end")),
        )
        .select(
            "deviceId",
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_s"),
        )
        .filter(F.col("gap_s") > max_gap_s)
    )


def check_clock_skew(
    messages: DataFrame, tolerance_s: float = 30, reset_after_s: float = 365 * DAY_S
) -> DataFrame:
    """Count each device's messages whose event time is skewed relative to ``broker_time``.

    A message is ``ahead`` if it leads broker time by more than ``tolerance_s``, which advances every stream's
    watermark. A lag above ``reset_after_s`` is too long for a late upload and counts as a clock ``reset``.
    """
    skew_s = seconds_between("broker_time", "timestamp")
    return (
        filter_valid_ticks(messages)
        .groupBy("deviceId")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(skew_s > tolerance_s).alias("ahead"),
            F.count_if(skew_s < -reset_after_s).alias("reset"),
            F.max(skew_s).alias("greatest_lead_s"),
        )
    )


def estimate_thermometer_bias(
    weather: DataFrame, cell_deg: float = 0.25, min_peers: int = 2
) -> DataFrame:
    """Estimate each device's temperature bias in degrees, relative to other devices in the same cell and hour.

    Readings are first averaged per device, cell and hour, so an id shared by many vehicles cannot dominate
    the baseline. ``comparisons`` counts the cell-hours in which the device had at least ``min_peers`` peers.
    """
    cell_hour_key = [*CELL, "hour"]
    temperature = F.col("temperature")
    device_means = (
        positions(weather.filter(measured("temperature").isNotNull()))
        .select(*POINT_COLUMNS, temperature)
        .distinct()
        .groupBy(
            *grid_cell_columns(point_from_columns(), cell_deg),
            period_index("timestamp", HOUR_S).alias("hour"),
            "deviceId"
        )
        .agg(F.avg(temperature).alias("temperature"))
    )
    totals = device_means.groupBy(*cell_hour_key).agg(
        F.sum(temperature).alias("total"), (F.count("*") - 1).alias("peers")
    )
    deviation = temperature - (F.col("total") - temperature) / F.col("peers")
    return (
        device_means.join(totals.filter(F.col("peers") >= min_peers), cell_hour_key)
        .groupBy("deviceId")
        .agg(
            F.count("*").alias("comparisons"),
            F.avg(deviation).alias("bias"),
            F.stddev_samp(deviation).alias("bias_sd"),
        )
    )


def check_gps_speed(
    vehicle: DataFrame, gps: DataFrame, tolerance_kmh: float = 20
) -> DataFrame:
    """Compare each device's GPS speed with its speedometer speed on matching ticks."""
    vehicle_speeds = max_speed_per_tick(vehicle.filter(F.isnotnull("speed")))
    gps_speeds = max_speed_per_tick(gps.filter(F.isnotnull("speed"))).withColumnRenamed(
        "speed", "gps_speed"
    )
    # Round so that floating-point error cannot push a difference equal to the tolerance above it.
    difference = F.round(F.abs(F.col("speed") - F.col("gps_speed")), 6)
    return (
        vehicle_speeds.join(gps_speeds, list(TICK_KEY))
        .withColumn("difference", difference)
        .groupBy("deviceId")
        .agg(
            F.count("*").alias("matched_ticks"),
            F.avg("difference").alias("mean_abs_diff"),
            F.max("difference").alias("max_abs_diff"),
            F.count_if(F.col("difference") > tolerance_kmh).alias("ticks_over"),
        )
    )


def check_heading(
    vehicle: DataFrame, min_hop_km: float = 0.1, tolerance_deg: float = 45
) -> DataFrame:
    """Compare each device's reported heading with the bearing to its next position."""
    direction = F.min(
        F.when(F.col("direction").isin(*COMPASS_POINTS), F.col("direction"))
    )
    heading_deg = (F.array_position(F.lit(list(COMPASS_POINTS)), direction) - 1) * (
        360 / len(COMPASS_POINTS)
    )
    hops = with_hops(
        positions(vehicle).groupBy(*POINT_COLUMNS).agg(heading_deg.alias("heading_deg"))
    )
    start = F.col("previous")
    return (
        hops.filter(
            F.col("plausible")
            & (F.col("hop_km") >= min_hop_km)
            & start.heading_deg.isNotNull()
        )
        .withColumn(
            "error_deg",
            angle_between(start.heading_deg, bearing_deg(start, point_from_columns())),
        )
        .groupBy("deviceId")
        .agg(
            F.count("*").alias("hops"),
            F.count_if(F.col("error_deg") > tolerance_deg).alias("wrong_hops"),
            F.avg("error_deg").alias("mean_error_deg"),
            F.count_distinct(start.heading_deg).alias("directions_used"),
        )
    )


def frames(traffic: DataFrame) -> DataFrame:
    """Deduplicate non-empty snapshots to one row per tick, keeping the minimum ``snapshot``."""
    snapshots = filter_valid_ticks(traffic).filter(F.col("snapshot") != "")
    return snapshots.groupBy(*TICK_KEY).agg(F.min("snapshot").alias("snapshot"))


def find_frozen_camera_runs(traffic: DataFrame, min_frames: int = 3) -> DataFrame:
    """Find runs of at least ``min_frames`` consecutive identical frames from a device."""
    # Compare SHA-256 digests of the full snapshots to avoid shuffling the images again.
    digests = frames(traffic).select(
        *TICK_KEY,
        F.unhex(F.sha2("snapshot", 256)).alias("digest"),
        F.length("snapshot").alias("chars")
    )
    return (
        aggregate_runs(
            digests, lambda previous, current: previous.digest != current.digest
        )
        .filter(F.col("size") >= min_frames)
        .select(
            "deviceId",
            F.col("first.timestamp").alias("first_time"),
            F.col("last.timestamp").alias("last_time"),
            F.col("size").alias("frames"),
            F.col("first.chars").cast("long").alias("snapshot_chars"),
        )
    )


def detect_impossible_travel(vehicle: DataFrame, min_jump_km: float = 1.0) -> DataFrame:
    """Count each device's isolated position outliers (``spikes``) and the ``jumps`` left after removing them.

    A jump is a move between two points that exceeds the maximum vehicle speed. A spike is a jump away from
    both its neighbours, with no jump between those two. Many jumps indicate an id shared by several vehicles.
    """

    def is_jump(start: Column, end: Column) -> Column:
        max_distance_km = (
            seconds_between(start.timestamp, end.timestamp) * MAX_SPEED_KMH / HOUR_S
        )
        return distance_km(start, end) > F.greatest(max_distance_km, F.lit(min_jump_km))

    previous = F.col("previous")
    point = F.struct(*POINT_ORDER)
    following = F.col("following")
    is_spike = (
        is_jump(previous, point)
        & is_jump(point, following)
        & ~is_jump(previous, following)
    )
    cleaned_points = (
        with_neighbours(points(vehicle), POINT_ORDER)
        .filter(~F.coalesce(is_spike, F.lit(False)))
        .select(*POINT_COLUMNS, F.col("position").alias("original_position"))
    )
    # A device's last point is never a spike, so its original row number equals the total point count.
    return (
        with_neighbours(cleaned_points, POINT_ORDER)
        .withColumn(
            "jump_km", F.when(is_jump(previous, point), distance_km(previous, point))
        )
        .groupBy("deviceId")
        .agg(
            F.max("original_position").alias("points"),
            (F.max("original_position") - F.count("*")).alias("spikes"),
            F.count("jump_km").alias("jumps"),
            F.max("jump_km").alias("longest_jump_km"),
        )
    )
