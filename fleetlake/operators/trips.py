"""Per-vehicle movement analysis: segments, trips, stops and route progress."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY, TRIP_GAP_S
from fleetlake.functions.clock import (
    HOUR_S,
    MINUTE_S,
    period_index,
    seconds_between,
    add_seconds,
)
from fleetlake.functions.geo import (
    ARRIVAL_RADIUS_KM,
    CELL_DEG,
    DESTINATION,
    ORIGIN,
    GeoPoint,
    bearing_deg,
    grid_cell_columns,
    distance_km,
    fraction_along,
    point_from_columns,
    interpolate_point,
    with_position,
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
from fleetlake.operators.quantiles import percentile, upper_median, get_values_at_ranks
from fleetlake.operators.sequences import (
    SLICE,
    Measure,
    aggregate_runs,
    sessions,
    partition_by_time_slice,
    with_neighbours,
    with_running_aggregates,
)


def detect_arrivals(
    vehicle_df: DataFrame,
    destination: GeoPoint = DESTINATION,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Return each device's first timestamp within ``radius_km`` of ``destination``, omitting those that never arrive."""
    within_radius_df = positions(vehicle_df).filter(
        distance_km(point_from_columns(), destination) <= radius_km
    )
    return within_radius_df.groupBy("deviceId").agg(
        F.min("timestamp").alias("arrived_at")
    )


def route_progress(
    vehicle_df: DataFrame,
    origin: GeoPoint = ORIGIN,
    destination: GeoPoint = DESTINATION,
) -> DataFrame:
    """Project each point onto the straight-line route, adding fraction covered and off-route and remaining distances."""
    return (
        points(vehicle_df)
        .withColumn(
            "progress", fraction_along(point_from_columns(), origin, destination)
        )
        .withColumn(
            "off_route_km",
            distance_km(
                point_from_columns(),
                interpolate_point(origin, destination, F.col("progress")),
            ),
        )
        .withColumn("remaining_km", distance_km(point_from_columns(), destination))
    )


def segments(vehicle_df: DataFrame) -> DataFrame:
    """Compute distance, elapsed time, implied speed and bearing between each device's consecutive points."""
    previous = F.col("previous")
    segment_km = distance_km(previous, point_from_columns())
    elapsed_s = seconds_between(previous.timestamp, "timestamp")
    has_moved = (previous.lat != F.col("lat")) | (previous.lon != F.col("lon"))
    return (
        with_neighbours(points(vehicle_df), POINT_ORDER)
        .filter(previous.isNotNull())
        .select(
            "deviceId",
            (F.col("position") - 1).alias("segment"),
            previous.timestamp.alias("start_time"),
            F.col("timestamp").alias("end_time"),
            segment_km.alias("distance_km"),
            elapsed_s.alias("elapsed_s"),
            F.try_divide(segment_km * HOUR_S, elapsed_s).alias("implied_kmh"),
            F.when(has_moved, bearing_deg(previous, point_from_columns())).alias(
                "bearing_deg"
            ),
        )
    )


def trip_summary(vehicle_df: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Return the tick count and speed statistics per trip. A gap longer than ``gap_s`` seconds ends a trip."""
    speed = F.col("speed")
    measures = {
        "ticks": Measure(F.sum, F.lit(1)),
        "speeds": Measure(F.sum, speed.isNotNull().cast("int")),
        "speed_sum": Measure(F.sum, speed),
        "top_speed": Measure(F.max, speed),
    }
    return sessions(max_speed_per_tick(vehicle_df), gap_s, measures).select(
        "deviceId",
        "start_time",
        "end_time",
        "ticks",
        F.try_divide("speed_sum", "speeds").alias("mean_speed"),
        "top_speed",
    )


def get_trip_endpoints(vehicle_df: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """Sessionize points into trips with start and end times, ``minutes``, and ``first`` and ``last`` points."""
    point = F.struct(*POINT_ORDER)
    trips_df = sessions(
        positions(vehicle_df),
        gap_s,
        {"first": Measure(F.min, point), "last": Measure(F.max, point)},
    )
    return trips_df.withColumn(
        "minutes", seconds_between("start_time", "end_time") / MINUTE_S
    )


def trip_flows(vehicle_df: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Build the origin-destination matrix: trip counts and durations per directed pair of grid cells."""
    od_cols = ["from_y", "from_x", "to_y", "to_x"]
    first, last = F.col("first"), F.col("last")
    trips_df = (
        get_trip_endpoints(vehicle_df)
        .filter(first != last)
        .select(
            *grid_cell_columns(first, cell_deg, od_cols[:2]),
            *grid_cell_columns(last, cell_deg, od_cols[2:]),
            "deviceId",
            "minutes",
        )
    )
    totals_df = trips_df.groupBy(*od_cols).agg(
        F.count("*").alias("trips"),
        F.count_distinct("deviceId").alias("vehicles"),
        F.avg("minutes").alias("mean_minutes"),
    )
    medians_df = get_values_at_ranks(
        trips_df, od_cols, "minutes", {"lower": percentile(50), "upper": upper_median}
    )
    return totals_df.join(
        medians_df.select(
            *od_cols,
            ((medians_df.lower + medians_df.upper) / 2).alias("median_minutes"),
        ),
        od_cols,
    )


def find_journeys(
    vehicle_df: DataFrame,
    origin: GeoPoint = ORIGIN,
    destination: GeoPoint = DESTINATION,
    radius_km: float = ARRIVAL_RADIUS_KM,
    minutes_range: tuple[float, float] = (40, 360),
) -> DataFrame:
    """Find every journey from a device's last point at the origin to its first point at the destination.

    Durations outside ``minutes_range`` are excluded: shorter ones are impossible, and longer ones are not a single drive.
    """

    def classify_endpoint(point: GeoPoint | Column) -> Column:
        at_origin, at_destination = (
            distance_km(point, endpoint) <= radius_km
            for endpoint in (origin, destination)
        )
        return F.when(at_origin, "origin").when(at_destination, "destination")

    previous = F.col("previous")
    hops_df = (
        with_neighbours(points(vehicle_df), POINT_ORDER)
        .filter(previous.isNotNull())
        .select(
            *POINT_COLUMNS,
            SLICE,
            previous.timestamp.alias("left_at"),
            classify_endpoint(previous).alias("leaves"),
            classify_endpoint(point_from_columns()).alias("reaches"),
        )
    )
    # A leg runs from a point at the origin or destination to the next such point.
    measures = {
        "longest_gap_s": Measure(F.max, seconds_between("left_at", "timestamp"))
    }
    legs_df = aggregate_runs(
        hops_df, lambda _, hop: hop.leaves.isNotNull(), measures, POINT_ORDER
    )
    return (
        legs_df.filter(
            (F.col("first.leaves") == "origin")
            & (F.col("last.reaches") == "destination")
        )
        .select(
            "deviceId",
            "first.left_at",
            F.col("last.timestamp").alias("arrived_at"),
            (seconds_between("first.left_at", "last.timestamp") / MINUTE_S).alias(
                "minutes"
            ),
            (F.col("size") + 1).alias("points"),
            "longest_gap_s",
        )
        .filter(F.col("minutes").between(*minutes_range))
    )


def detect_stops(vehicle_df: DataFrame, min_duration_s: float = 120) -> DataFrame:
    """Return the location and duration of each period in which a device was stationary and still reporting."""
    readings_df = with_position(
        filter_valid_ticks(vehicle_df).filter(F.isnotnull("speed"))
    )
    points_df = readings_df.groupBy(*POINT_COLUMNS).agg(
        F.bool_and(F.col("speed") == 0).alias("still")
    )
    ticks_df = (
        partition_by_time_slice(points_df)
        .groupBy(*TICK_KEY, SLICE)
        .agg(
            F.bool_and("still").alias("still"),
            F.count("lat").alias("places"),
            F.sum("lat").alias("lat_sum"),
            F.sum("lon").alias("lon_sum"),
        )
    )

    def starts_new_run(previous: Column, current: Column) -> Column:
        has_gap = seconds_between(previous.timestamp, current.timestamp) > TRIP_GAP_S
        return (previous.still != current.still) | has_gap

    measures = {
        name: Measure(F.sum, F.col(name)) for name in ("places", "lat_sum", "lon_sum")
    }
    duration_s = seconds_between("first.timestamp", "last.timestamp")
    return (
        aggregate_runs(ticks_df, starts_new_run, measures)
        .filter(F.col("first.still") & (duration_s >= min_duration_s))
        .select(
            "deviceId",
            F.col("first.timestamp").alias("start_time"),
            F.col("last.timestamp").alias("end_time"),
            duration_s.alias("duration_s"),
            F.col("size").alias("ticks"),
            F.try_divide("lat_sum", "places").alias("lat"),
            F.try_divide("lon_sum", "places").alias("lon"),
        )
    )


def resample(vehicle_df: DataFrame, step_s: int = MINUTE_S) -> DataFrame:
    """Resample each device's position at multiples of ``step_s`` seconds, interpolating within trips."""
    deduplicated_df = (
        positions(vehicle_df)
        .groupBy(*TICK_KEY)
        .agg(F.min(F.struct("lat", "lon")).alias("place"))
    )
    previous = F.col("previous")
    # Each point emits the steps in (previous timestamp, timestamp]. With no previous point, only an exact match counts.
    lower_bound = F.coalesce(previous.timestamp, add_seconds("timestamp", -1e-6))
    first_step = period_index(lower_bound, step_s) + 1
    last_step = period_index("timestamp", step_s)
    is_interpolated = F.col("minute_time") != F.col("timestamp")
    interpolated_point = interpolate_point(
        previous,
        point_from_columns(),
        seconds_between(previous.timestamp, "minute_time") / F.col("hop_s"),
    )
    return (
        with_hops(deduplicated_df.select(*TICK_KEY, "place.*"))
        .filter(first_step <= last_step)
        .withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .withColumn("minute_time", F.timestamp_seconds(F.col("step") * step_s))
        .select(
            "deviceId",
            "minute_time",
            F.when(is_interpolated, interpolated_point.lat)
            .otherwise(F.col("lat"))
            .alias("lat"),
            F.when(is_interpolated, interpolated_point.lon)
            .otherwise(F.col("lon"))
            .alias("lon"),
            is_interpolated.alias("interpolated"),
        )
    )


def detect_geofence_crossings(
    points_df: DataFrame,
    last_crossings_df: DataFrame | None = None,
    centre: GeoPoint = DESTINATION,
    radius_km: float = ARRIVAL_RADIUS_KM,
) -> DataFrame:
    """Return ``enter`` and ``leave`` events, with their ``visit`` number, for the geofence around ``centre``.

    Devices are assumed to start outside. For incremental processing, pass each device's latest
    crossing as ``last_crossings_df``; all new points must be later than that crossing.
    """
    flagged_df = points_df.select(
        *POINT_COLUMNS,
        (distance_km(point_from_columns(), centre) <= radius_km).alias("inside"),
    )
    flagged_df = flagged_df.withColumn("visits_before", F.lit(None).cast("long"))
    if last_crossings_df is not None:
        flagged_df = flagged_df.union(
            last_crossings_df.select(*POINT_COLUMNS, F.col("event") == "enter", "visit")
        )
    is_new = F.isnull("visits_before")
    is_inside = F.col("inside")
    transitions_df = with_neighbours(flagged_df, POINT_ORDER).filter(
        ~is_new | (is_inside != F.coalesce("previous.inside", F.lit(False)))
    )
    visit_count = Measure(F.sum, F.coalesce("visits_before", is_inside.cast("long")))
    return (
        with_running_aggregates(
            transitions_df.select(flagged_df.columns),
            {"visit": visit_count},
            POINT_ORDER,
        )
        .filter(is_new)
        .select(
            *POINT_COLUMNS,
            F.when(is_inside, "enter").otherwise("leave").alias("event"),
            "visit",
        )
    )
