"""Fleet management reports: daily activity, fleet composition and tracker-to-vehicle history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY
from fleetlake.functions.clock import MINUTE_S, utc_date
from fleetlake.functions.columns import (
    normalize_category,
    is_incident,
    create_literal_df,
    measured,
)
from fleetlake.operators.points import points, filter_valid_ticks, with_hops
from fleetlake.operators.sequences import aggregate_runs, with_neighbours


def daily_report(vehicle_df: DataFrame, emergency_df: DataFrame) -> DataFrame:
    """Return distance, driving time, top speed and incident count for each device and day with points."""
    device_day = ["deviceId", utc_date().alias("day")]

    def sum_plausible_hops(column: str) -> Column:
        return F.sum(F.when(F.col("plausible"), F.col(column)).otherwise(0.0))

    driving_df = (
        with_hops(points(vehicle_df))
        .groupBy(*device_day)
        .agg(
            F.count("*").alias("points"),
            sum_plausible_hops("hop_km").alias("distance_km"),
            (sum_plausible_hops("hop_s") / MINUTE_S).alias("road_minutes"),
        )
    )
    speeds_df = (
        filter_valid_ticks(vehicle_df)
        .groupBy(*device_day)
        .agg(F.max(measured("speed")).alias("top_speed"))
    )
    reports_df = filter_valid_ticks(emergency_df).filter(is_incident())
    incidents_df = reports_df.groupBy(*device_day).agg(
        F.count_distinct("incidentId").alias("incidents")
    )
    join_keys = ["deviceId", "day"]
    return (
        driving_df.join(speeds_df, join_keys, "left")
        .join(incidents_df, join_keys, "left")
        .fillna({"incidents": 0})
    )


def mix_rollup(vehicle_df: DataFrame) -> DataFrame:
    """Roll up activity by fuel type, make and model. ``level`` is the number of dimensions grouped by."""
    dimensions = ["fuelType", "make", "model"]
    # Pre-aggregate per device so that the rollup expands only these aggregates, not every record.
    per_device_df = (
        filter_valid_ticks(vehicle_df)
        .distinct()
        .groupBy(*dimensions, "deviceId")
        .agg(
            F.count("*").alias("records"),
            F.sum(measured("speed")).alias("speed_sum"),
            F.count(measured("speed")).alias("speeds"),
        )
        .withColumns(
            {
                name: F.coalesce(
                    F.nullif(normalize_category(name), F.lit("")), F.lit("unknown")
                )
                for name in dimensions
            }
        )
    )
    # Spark's rollup emits no grand total for empty input, so add a zero-count placeholder row.
    # The filter below drops the extra groups it creates, except for the grand total.
    placeholder_df = create_literal_df(
        vehicle_df.sparkSession, [(0,)], "records BIGINT"
    )
    return (
        per_device_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("records").alias("records"),
            F.count_distinct("deviceId").alias("vehicles"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("mean_speed"),
        )
        .filter((F.col("records") > 0) | (F.col("level") == 0))
        .select("level", *dimensions, "records", "vehicles", "mean_speed")
    )


def profile_history(vehicle_df: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension (SCD2) of each tracker's vehicle profile.

    A new ``version`` starts whenever make, model, year or fuel type changes, ignoring case and
    padding. Each version is valid until the next one starts.
    """
    profile = F.struct(
        normalize_category("make").alias("make"),
        normalize_category("model").alias("model"),
        "year",
        normalize_category("fuelType").alias("fuelType"),
    )
    has_complete_profile = (
        F.isnotnull("year")
        & (F.trim("make") != "")
        & (F.trim("model") != "")
        & (F.trim("fuelType") != "")
    )
    ticks_df = (
        filter_valid_ticks(vehicle_df)
        .filter(has_complete_profile)
        .groupBy(*TICK_KEY)
        .agg(F.min(profile).alias("profile"))
    )
    versions_df = aggregate_runs(
        ticks_df, lambda previous, current: previous.profile != current.profile
    )
    return with_neighbours(versions_df.select("deviceId", "first.*", "size")).select(
        "deviceId",
        F.col("position").alias("version"),
        "profile.*",
        F.col("timestamp").alias("valid_from"),
        F.col("following.timestamp").alias("valid_to"),
        F.col("size").alias("ticks"),
    )
