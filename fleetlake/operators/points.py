"""Extract device positions and the movements between them.

A *point* is a distinct combination of device, timestamp and valid position. A *hop* is the segment
between two consecutive points of a device. A hop is *plausible* if its duration is positive and at
most ``TRIP_GAP_S``, and its implied speed is at most ``MAX_SPEED_KMH``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import MAX_SPEED_KMH, TICK_KEY, TRIP_GAP_S
from fleetlake.functions.clock import HOUR_S, period_index, seconds_between
from fleetlake.functions.columns import all_not_null
from fleetlake.functions.geo import (
    distance_km,
    point_from_columns,
    filter_valid_positions,
)
from fleetlake.operators.sequences import (
    slice_with_overlap,
    slice_window,
    drop_overlap_rows,
)

POINT_ORDER = ("timestamp", "lat", "lon")
POINT_COLUMNS = ("deviceId", *POINT_ORDER)


def filter_valid_ticks(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null device ID and timestamp."""
    return df.filter(all_not_null(*TICK_KEY))


def positions(df: DataFrame) -> DataFrame:
    """Keep rows with a device ID, timestamp and valid position, including duplicates."""
    return filter_valid_positions(filter_valid_ticks(df))


def points(df: DataFrame) -> DataFrame:
    """Return the distinct combinations of device ID, timestamp and valid position."""
    return positions(df).select(*POINT_COLUMNS).distinct()


def deduplicate_points_per_period(df: DataFrame, period_s: int) -> DataFrame:
    """Keep only the first and last point for each device, position and period.

    Any interval of at least ``period_s`` seconds that contains a point of a group also contains its
    first or last point. Presence queries therefore give the same result, however many trackers report
    the same ID and position.
    """
    return (
        positions(df)
        .groupBy(
            "deviceId",
            "lat",
            "lon",
            period_index("timestamp", period_s) if period_s else "timestamp",
        )
        .agg(
            F.array_distinct(F.array(F.min("timestamp"), F.max("timestamp"))).alias(
                "times"
            )
        )
        .select("deviceId", F.explode("times").alias("timestamp"), "lat", "lon")
    )


def max_speed_per_tick(df: DataFrame) -> DataFrame:
    """Return one row per tick with its maximum ``speed``."""
    return filter_valid_ticks(df).groupBy(*TICK_KEY).agg(F.max("speed").alias("speed"))


def is_plausible_hop(hop_km: Column, hop_s: Column) -> Column:
    """Check whether a hop of this distance and duration is plausible; false if there is no hop."""
    return F.coalesce(
        (hop_s <= TRIP_GAP_S) & (F.try_divide(hop_km * HOUR_S, hop_s) <= MAX_SPEED_KMH),
        F.lit(False),
    )


def with_hops(points_df: DataFrame) -> DataFrame:
    """Add ``previous``, ``hop_km``, ``hop_s`` and ``plausible`` for the hop ending at each point.

    ``previous`` is the device's preceding row as a struct, or null if the gap exceeds ``TRIP_GAP_S``.
    """
    row_struct = F.struct(*points_df.drop("deviceId").columns)
    previous = F.col("previous")
    lagged_df = slice_with_overlap(points_df, before_s=TRIP_GAP_S).withColumn(
        "previous", F.lag(row_struct).over(slice_window(POINT_ORDER))
    )
    hop_s = seconds_between(previous.timestamp, "timestamp")
    return (
        drop_overlap_rows(lagged_df)
        .withColumn("previous", F.when(hop_s <= TRIP_GAP_S, previous))
        .withColumns(
            {"hop_km": distance_km(previous, point_from_columns()), "hop_s": hop_s}
        )
        .withColumn("plausible", is_plausible_hop(F.col("hop_km"), F.col("hop_s")))
    )
