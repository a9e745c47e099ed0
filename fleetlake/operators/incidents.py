"""Analyse incident reports together with the surrounding weather, traffic and vehicle data."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.feeds import INCIDENT_TYPES, TICK_KEY, WEATHER_CONDITIONS
from fleetlake.functions.clock import period_index, seconds_between, add_seconds
from fleetlake.functions.columns import (
    all_not_null,
    is_active,
    is_incident,
    measured,
    union_all,
)
from fleetlake.functions.geo import (
    CELL,
    grid_cell_columns,
    point_from_columns,
    filter_valid_positions,
)
from fleetlake.operators.devices import frames
from fleetlake.operators.environment import tick_conditions
from fleetlake.operators.joins import filter_by_keys, join_in_blocks
from fleetlake.operators.points import (
    POINT_COLUMNS,
    points,
    positions,
    deduplicate_points_per_period,
    max_speed_per_tick,
    filter_valid_ticks,
)
from fleetlake.operators.proximity import SearchBounds, join_nearby
from fleetlake.operators.range_sums import sum_nearby_readings
from fleetlake.operators.sequences import (
    slice_with_overlap,
    slice_window,
    drop_overlap_rows,
)
from fleetlake.workspace import materialize, materialize_and_count

REPORT_COLUMNS = ("incidentId", "deviceId", "timestamp", "location", "type")

# The responder search starts with a radius expected to contain about this many observations, and
# expands by this factor for reports with too few matches.
_INITIAL_SEARCH_OBSERVATIONS = 30
_RADIUS_GROWTH_FACTOR = 4


def reports(emergency_df: DataFrame) -> DataFrame:
    """Return distinct incident reports with non-null ``REPORT_COLUMNS`` and a valid ``lat`` and ``lon``."""
    return filter_valid_positions(
        emergency_df.filter(is_incident() & all_not_null(*REPORT_COLUMNS))
        .select(*REPORT_COLUMNS)
        .distinct()
    )


def rate_by_weather(weather_df: DataFrame, emergency_df: DataFrame) -> DataFrame:
    """Return incident counts by type and the incident rate per 1,000 ticks for each weather condition."""
    types_by_column = dict(
        zip(["accidents", "fires", "medical", "police"], INCIDENT_TYPES)
    )
    flags = {
        name: F.col("type") == incident_type
        for name, incident_type in types_by_column.items()
    } | {"incident_ticks": is_incident()}
    ticks_df = (
        filter_valid_ticks(emergency_df)
        .groupBy(*TICK_KEY)
        .agg(*(F.bool_or(flag).alias(name) for name, flag in flags.items()))
    )
    conditions_df = tick_conditions(
        weather_df.filter(F.col("weatherCondition").isin(*WEATHER_CONDITIONS))
    )
    rate = F.col("rate_per_1000")
    rates_df = (
        ticks_df.join(conditions_df, list(TICK_KEY))
        .groupBy("weatherCondition")
        .agg(
            F.count("*").alias("ticks"),
            *(F.count_if(name).alias(name) for name in flags),
        )
        .withColumn("rate_per_1000", 1000 * F.col("incident_ticks") / F.col("ticks"))
    )
    # Collecting into one array is safe: there is only one row for each of the four conditions.
    collected_df = rates_df.agg(
        F.collect_list(F.struct("*")).alias("rates"),
        F.max(F.when(F.col("weatherCondition") == "Sunny", rate)).alias("sunny"),
    )
    with_baseline_df = collected_df.select(F.inline("rates"), "sunny")
    return with_baseline_df.withColumn(
        "relative_to_sunny", F.try_divide(rate, "sunny")
    ).drop("sunny")


def vehicles_nearby(
    emergency_df: DataFrame,
    vehicle_df: DataFrame,
    radius_km: float = 0.5,
    within_s: int = 120,
) -> DataFrame:
    """Return the count and minimum distance of other vehicles seen nearby shortly after each active report."""
    active_df = reports(emergency_df.filter(is_active()))
    nearby_stats_df = (
        join_nearby(
            active_df,
            deduplicate_points_per_period(vehicle_df, within_s),
            SearchBounds(radius_km, after_s=within_s),
        )
        .filter(F.col("near_deviceId") != F.col("deviceId"))
        .groupBy(*REPORT_COLUMNS)
        .agg(
            F.count_distinct("near_deviceId").alias("vehicles"),
            F.min("distance_km").alias("nearest_km"),
        )
    )
    return (
        active_df.select(*REPORT_COLUMNS)
        .join(nearby_stats_df, list(REPORT_COLUMNS), "left")
        .fillna({"vehicles": 0})
    )


def speed_impact(
    emergency_df: DataFrame,
    vehicle_df: DataFrame,
    radius_km: float = 1.0,
    span_s: int = 600,
) -> DataFrame:
    """Compare the mean nearby speed in the ``span_s`` seconds before and after each active report."""
    active_df = reports(emergency_df.filter(is_active()))
    readings_df = (
        positions(vehicle_df.filter(measured("speed").isNotNull()))
        .select(*POINT_COLUMNS, "speed")
        .distinct()
    )
    spans = {"before": (-span_s, 0), "after": (0, span_s)}
    metrics = {"readings": F.col("count"), "speed": F.col("total") / F.col("count")}
    pivot_columns = (
        F.max(F.when(F.col("span") == span, metric)).alias(f"{name}_{span}")
        for name, metric in metrics.items()
        for span in spans
    )
    speed_stats_df = (
        sum_nearby_readings(active_df, readings_df, "speed", radius_km, spans)
        .groupBy(*REPORT_COLUMNS)
        .agg(*pivot_columns)
    )
    return (
        active_df.select(*REPORT_COLUMNS)
        .join(speed_stats_df, list(REPORT_COLUMNS), "left")
        .fillna({"readings_before": 0, "readings_after": 0})
        .withColumn("speed_ratio", F.try_divide("speed_after", "speed_before"))
    )


def _get_position_observations(vehicle_df: DataFrame, max_age_s: int) -> DataFrame:
    """Return one position per tick, with the time of the device's next position as ``replaced_at``.

    ``replaced_at`` may be null if the next position is more than ``max_age_s`` seconds later.
    """
    ticks_df = (
        positions(vehicle_df)
        .groupBy(*TICK_KEY)
        .agg(F.max(F.struct("lat", "lon")).alias("place"))
    )
    next_time = F.lead("timestamp").over(slice_window())
    with_next_time_df = slice_with_overlap(ticks_df, after_s=max_age_s).withColumn(
        "replaced_at", next_time
    )
    return drop_overlap_rows(with_next_time_df).select(
        *TICK_KEY, "place.*", "replaced_at"
    )


def _compute_search_radii(
    observations_df: DataFrame, max_bounds: SearchBounds
) -> list[float]:
    """Return increasing search radii up to the maximum, starting smaller when traffic is denser."""
    density_ratio = (
        max_bounds.typical_crowd(observations_df) / _INITIAL_SEARCH_OBSERVATIONS
    )
    expansion_count = max(0, round(math.log(density_ratio, _RADIUS_GROWTH_FACTOR)))
    return [
        max_bounds.radius_km / _RADIUS_GROWTH_FACTOR**steps
        for steps in range(expansion_count, -1, -1)
    ]


def nearest_responders(
    emergency_df: DataFrame,
    vehicle_df: DataFrame,
    count: int = 3,
    radius_km: float = 5.0,
    max_age_s: int = 120,
) -> DataFrame:
    """Find the ``count`` other vehicles nearest to each active report, by last known position.

    In dense traffic the full radius contains far more vehicles than needed, so the search starts with
    a small radius and expands only for reports with too few matches. The result is exact.
    """
    observations_df = materialize(_get_position_observations(vehicle_df, max_age_s))
    rounded_km = F.round("distance_km", 6)
    distance_window = Window.partitionBy(*REPORT_COLUMNS).orderBy(
        rounded_km, "near_deviceId"
    )
    is_last_known = F.coalesce(
        F.col("near_replaced_at") > F.col("timestamp"), F.lit(True)
    )

    def find_nearest(pending_df: DataFrame, within_km: float) -> DataFrame:
        return (
            join_nearby(
                pending_df, observations_df, SearchBounds(within_km, before_s=max_age_s)
            )
            .filter(is_last_known & (F.col("near_deviceId") != F.col("deviceId")))
            .select(
                *REPORT_COLUMNS,
                F.row_number().over(distance_window).alias("rank"),
                F.col("near_deviceId").alias("responder"),
                F.col("near_timestamp").alias("seen_at"),
                "distance_km",
            )
            .filter(F.col("rank") <= count)
        )

    *smaller_radii, _ = _compute_search_radii(
        observations_df, SearchBounds(radius_km, before_s=max_age_s)
    )
    pending_df, result_dfs = reports(emergency_df.filter(is_active())), []
    for within_km in smaller_radii:
        matches_df = materialize(find_nearest(pending_df, within_km))
        # The margin rules out a tie, after rounding, with a vehicle just outside the radius.
        resolved_df = matches_df.filter(
            (F.col("rank") == count) & (F.col("distance_km") < within_km - 2e-6)
        ).select(*REPORT_COLUMNS)
        result_dfs.append(
            matches_df.join(resolved_df, list(REPORT_COLUMNS), "left_semi")
        )
        pending_df = materialize(
            pending_df.join(resolved_df, list(REPORT_COLUMNS), "left_anti")
        )
    return union_all([*result_dfs, find_nearest(pending_df, radius_km)])


def accident_evidence(
    emergency_df: DataFrame,
    traffic_df: DataFrame,
    vehicle_df: DataFrame,
    within_s: int = 120,
) -> DataFrame:
    """Return the reporting device's camera frames and speeds within ``within_s`` seconds of each accident report.

    An accident without frames still yields one row. Frames are prefiltered to the devices and periods
    that have an accident, and skewed device IDs are joined in blocks.
    """
    accidents_df = (
        emergency_df.filter(
            (F.col("type") == "Accident") & all_not_null("incidentId", *TICK_KEY)
        )
        .select("incidentId", "deviceId", F.col("timestamp").alias("reported_at"))
        .distinct()
    )
    period_s = max(within_s, 1)
    join_keys = ["deviceId", "period"]
    period_bounds = (
        period_index(add_seconds("reported_at", offset_s), period_s)
        for offset_s in (-within_s, within_s)
    )
    probes_df, probe_count = materialize_and_count(
        accidents_df.withColumn("period", F.explode(F.sequence(*period_bounds)))
    )

    def filter_to_accident_periods(df: DataFrame) -> DataFrame:
        bucketed_df = filter_valid_ticks(df).withColumn(
            "period", period_index("timestamp", period_s)
        )
        return filter_by_keys(bucketed_df, probes_df.select(join_keys), probe_count)

    frames_df = materialize(
        frames(filter_to_accident_periods(traffic_df))
        .join(
            max_speed_per_tick(filter_to_accident_periods(vehicle_df)),
            list(TICK_KEY),
            "left",
        )
        .withColumn("period", period_index("timestamp", period_s))
        .withColumnRenamed("timestamp", "frame_time")
    )
    is_in_time_range = F.abs(seconds_between("reported_at", "frame_time")) <= within_s
    evidence_df = (
        join_in_blocks(probes_df, frames_df, join_keys)
        .filter(is_in_time_range)
        .drop("period")
    )
    return accidents_df.join(evidence_df, accidents_df.columns, "left")


def rank_blackspots(
    emergency_df: DataFrame,
    vehicle_df: DataFrame,
    top_n: int = 20,
    min_points: int = 5,
    cell_deg: float = 0.01,
) -> DataFrame:
    """Return the ``top_n`` grid cells with the most incident reports relative to traffic volume."""
    cell_columns = grid_cell_columns(point_from_columns(), cell_deg)
    incidents_df = (
        filter_valid_positions(
            emergency_df.filter(is_incident() & F.isnotnull("incidentId"))
        )
        .groupBy(*cell_columns, "incidentId")
        .agg(F.bool_or(F.col("type") == "Accident").alias("is_accident"))
        .groupBy(*CELL)
        .agg(
            F.count("*").alias("incidents"),
            F.count_if("is_accident").alias("accidents"),
        )
    )
    traffic_volume_df = (
        points(vehicle_df)
        .groupBy(*cell_columns)
        .agg(F.count("*").alias("points"))
        .filter(F.col("points") >= min_points)
    )
    sort_order = [F.desc("rate_per_1000"), F.desc("incidents"), *CELL]
    top_cells_df = (
        incidents_df.join(traffic_volume_df, list(CELL))
        .withColumn("rate_per_1000", 1000 * F.col("incidents") / F.col("points"))
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # The unpartitioned window is safe because it receives at most ``top_n`` rows.
    return top_cells_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"), "*"
    )
