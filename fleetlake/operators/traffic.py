"""Traffic analytics from fleet telemetry: density, congestion, stop hotspots, convoys and travel times."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY
from fleetlake.functions.clock import (
    HOUR_S,
    MINUTE_S,
    period_index,
    period_start,
    utc_date,
    utc_hour,
)
from fleetlake.functions.columns import is_moving
from fleetlake.functions.geo import (
    CELL,
    CELL_DEG,
    DESTINATION,
    GeoPoint,
    encode_cell_id,
    grid_cell_columns,
    distance_km,
    point_from_columns,
)
from fleetlake.operators.graphs import shortest_path_costs_to, with_connected_components
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.points import (
    POINT_COLUMNS,
    points,
    positions,
    deduplicate_points_per_period,
    filter_valid_ticks,
    with_hops,
)
from fleetlake.operators.proximity import SearchBounds, join_nearby
from fleetlake.operators.quantiles import percentile, get_values_at_ranks
from fleetlake.workspace import materialize, materialize_and_count

_ALL_HOURS = -1


def compute_density(
    vehicle_df: DataFrame,
    traffic_df: DataFrame,
    window_s: int = 300,
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Compute mean speed and point, vehicle and camera snapshot counts per time window and grid cell."""
    snapshot_ticks_df = (
        filter_valid_ticks(traffic_df)
        .filter(F.col("snapshot") != "")
        .select(*TICK_KEY)
        .distinct()
    )
    return (
        positions(vehicle_df)
        .groupBy(*POINT_COLUMNS)
        .agg(F.max("speed").alias("speed"))
        .join(
            snapshot_ticks_df.withColumn("pictured", F.lit(True)),
            list(TICK_KEY),
            "left",
        )
        .groupBy(
            period_start("timestamp", window_s).alias("window_start"),
            *grid_cell_columns(point_from_columns(), cell_deg)
        )
        .agg(
            F.count("*").alias("points"),
            F.count_distinct("deviceId").alias("vehicles"),
            F.avg("speed").alias("mean_speed"),
            F.count("pictured").alias("snapshots"),
        )
    )


def get_moving_readings(vehicle_df: DataFrame) -> DataFrame:
    """Return the distinct points and speeds of moving vehicles."""
    return (
        positions(vehicle_df.filter(is_moving()))
        .select(*POINT_COLUMNS, "speed")
        .distinct()
    )


def congestion_ranking(
    vehicle_df: DataFrame,
    top_n: int = 10,
    min_readings: int = 5,
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Return the ``top_n`` cells with the lowest ratio of median to free-flow speed for each hour of day.

    A cell's free-flow speed is the 85th percentile of its speeds across all hours.
    """
    # Emit each reading for its own hour and for the all-hours group, so one ranking yields both percentiles.
    hour = F.explode(F.array(utc_hour(), F.lit(_ALL_HOURS))).alias("hour_of_day")
    speeds_df = get_moving_readings(vehicle_df).select(
        *grid_cell_columns(point_from_columns(), cell_deg), hour, "speed"
    )
    percentiles_df = get_values_at_ranks(
        speeds_df,
        [*CELL, "hour_of_day"],
        "speed",
        {"median_kmh": percentile(50), "p85": percentile(85)},
    )
    is_all_hours = F.col("hour_of_day") == _ALL_HOURS
    rank_window = Window.partitionBy("hour_of_day").orderBy("speed_ratio", *CELL)
    return (
        percentiles_df.withColumn(
            "free_flow_kmh",
            F.max(F.when(is_all_hours, F.col("p85"))).over(Window.partitionBy(*CELL)),
        )
        .filter(~is_all_hours & (F.col("size") >= min_readings))
        .withColumn("speed_ratio", F.col("median_kmh") / F.col("free_flow_kmh"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "hour_of_day",
            "rank",
            *CELL,
            F.col("size").alias("readings"),
            "median_kmh",
            "free_flow_kmh",
            "speed_ratio"
        )
    )


def convoy_pairs(
    vehicle_df: DataFrame,
    radius_km: float = 0.5,
    within_s: int = 30,
    min_minutes: int = 10,
) -> DataFrame:
    """Find device pairs that were near each other in at least ``min_minutes`` distinct minutes of a day."""
    # The period divides both the time tolerance and a minute, so deduplication preserves every pair's minutes.
    points_df = materialize(
        deduplicate_points_per_period(
            vehicle_df, min(within_s, math.gcd(within_s, MINUTE_S))
        )
    )
    # Self-join forward in time, attributing each match to the minute of its earlier point.
    matches_df = join_nearby(
        points_df, points_df, SearchBounds(radius_km, after_s=within_s, bucket_scale=2)
    )
    minute = period_index("timestamp", MINUTE_S)
    minutes_per_hour = F.lit(HOUR_S // MINUTE_S)
    minute_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(minute, minutes_per_hour).cast("int")
    )
    return (
        matches_df.filter(F.col("deviceId") != F.col("near_deviceId"))
        # With partial aggregation, each task shuffles one minute bitmap per pair and hour, regardless of match count.
        .groupBy(
            F.least("deviceId", "near_deviceId").alias("device_a"),
            F.greatest("deviceId", "near_deviceId").alias("device_b"),
            period_start("timestamp", HOUR_S).alias("hour"),
        )
        .agg(
            F.bit_or(minute_bit).alias("minutes"),
            F.min(minute).alias("first"),
            F.max(minute).alias("last"),
        )
        .groupBy("device_a", "device_b", utc_date("hour").alias("day"))
        .agg(
            F.sum(F.bit_count("minutes")).alias("minutes_together"),
            F.timestamp_seconds(F.min("first") * MINUTE_S).alias("first_minute"),
            F.timestamp_seconds(F.max("last") * MINUTE_S).alias("last_minute"),
        )
        .filter(F.col("minutes_together") >= min_minutes)
    )


def stop_hotspots(
    vehicle_df: DataFrame, cell_deg: float = 0.001, min_points: int = 5
) -> DataFrame:
    """Cluster adjacent grid cells that each contain at least ``min_points`` stationary points."""
    stops_df = materialize(
        points(vehicle_df.filter(F.col("speed") == 0))
        .groupBy(*grid_cell_columns(point_from_columns(), cell_deg), "deviceId")
        .agg(
            F.count("*").alias("points"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lon").alias("lon_sum"),
        )
    )
    y, x = map(F.col, CELL)
    stops_df = stops_df.withColumn("node", encode_cell_id(y, x))
    cell_totals_df = stops_df.groupBy("node").agg(F.sum("points").alias("cell_points"))
    dense_df, dense_cell_count = materialize_and_count(
        cell_totals_df.filter(F.col("cell_points") >= min_points)
    )
    # Adjacency is symmetric, so only four of the eight neighbours need to be checked.
    offsets = [
        encode_cell_id(F.lit(dy), F.lit(dx))
        for dy, dx in [(0, 1), (1, -1), (1, 0), (1, 1)]
    ]
    neighbours_df = dense_df.select(
        F.col("node").alias("src"),
        F.explode(F.array(*(dense_df.node + offset for offset in offsets))),
    )
    edges_df = neighbours_df.toDF("src", "dst").join(
        dense_df.select(F.col("node").alias("dst")), "dst", "left_semi"
    )
    dense_stops_df = lookup_join(stops_df, dense_df, ["node"], dense_cell_count).filter(
        F.isnotnull("cell_points")
    )
    return (
        with_connected_components(dense_stops_df, "node", edges_df)
        .groupBy("component")
        .agg(
            F.min_by(y, "node").alias("anchor_y"),
            F.min_by(x, "node").alias("anchor_x"),
            F.count_distinct("node").alias("cells"),
            F.sum("points").alias("points"),
            F.count_distinct("deviceId").alias("vehicles"),
            (F.sum("lat_sum") / F.sum("points")).alias("lat"),
            (F.sum("lon_sum") / F.sum("points")).alias("lon"),
        )
        .drop("component")
    )


def build_cell_links(vehicle_df: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Build directed edges between cells, with ``cost`` in minutes between cell centres at the observed speed."""

    def get_cell_centre(y_col: str, x_col: str) -> GeoPoint:
        return GeoPoint(
            (F.col(y_col) + 0.5) * cell_deg, (F.col(x_col) + 0.5) * cell_deg
        )

    return (
        with_hops(points(vehicle_df))
        .filter("plausible")
        .select(
            *grid_cell_columns(F.col("previous"), cell_deg),
            *grid_cell_columns(point_from_columns(), cell_deg, ("to_y", "to_x")),
            "hop_km",
            "hop_s"
        )
        .filter((F.col("cell_y") != F.col("to_y")) | (F.col("cell_x") != F.col("to_x")))
        .groupBy(*CELL, "to_y", "to_x")
        .agg(
            F.try_divide(F.sum("hop_s") / MINUTE_S, F.sum("hop_km")).alias(
                "minutes_per_km"
            )
        )
        .withColumn(
            "cost",
            distance_km(get_cell_centre(*CELL), get_cell_centre("to_y", "to_x"))
            * F.col("minutes_per_km"),
        )
        .filter(F.isnotnull("cost"))
    )


def fastest_routes(
    vehicle_df: DataFrame,
    destination: GeoPoint = DESTINATION,
    cell_deg: float = CELL_DEG,
) -> DataFrame:
    """Compute the shortest travel time in ``minutes`` from each cell to the destination cell over observed edges."""
    target_cell = (
        math.floor(destination.lat / cell_deg),
        math.floor(destination.lon / cell_deg),
    )
    return shortest_path_costs_to(
        build_cell_links(vehicle_df, cell_deg), target_cell
    ).withColumnRenamed("cost", "minutes")
