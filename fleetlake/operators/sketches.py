"""Approximate aggregations that merge bounded-size sketches instead of shuffling raw rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.clock import utc_date, utc_hour
from fleetlake.functions.columns import is_moving, union_all
from fleetlake.functions.geo import (
    CELL,
    CELL_DEG,
    grid_cell_columns,
    point_from_columns,
    filter_valid_positions,
)
from fleetlake.operators.points import positions

# 2**13 registers take at most 8 kB and have a standard error of about 1.2%.
_SKETCH_BITS = 13


def device_sketch() -> Column:
    """Aggregate device IDs into a HyperLogLog sketch. IDs are hashed first so empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64("deviceId"), _SKETCH_BITS)


def vehicle_sketches(vehicle_df: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of device IDs per day and grid cell."""
    by_day_and_cell = positions(vehicle_df).groupBy(
        utc_date().alias("day"), *grid_cell_columns(point_from_columns(), cell_deg)
    )
    return by_day_and_cell.agg(device_sketch().alias("sketch"))


def estimate_active_vehicles(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ``vehicles`` per cell and day, per cell, per day and overall."""
    scope = F.lit(["cell_day", "day", "cell", "all"])[
        F.grouping("day") * 2 + F.grouping("cell_y")
    ]
    return (
        sketches_df.groupingSets([["day", *CELL], ["day"], CELL, []], "day", *CELL)
        .agg(
            scope.alias("scope"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles"),
        )
        .select("scope", "day", *CELL, "vehicles")
    )


def estimate_speed_percentiles(
    vehicle_df: DataFrame, cell_deg: float = CELL_DEG
) -> DataFrame:
    """Estimate p50, p85 and p95 moving speeds per cell and hour of day, with at most 0.1% rank error."""
    return (
        filter_valid_positions(
            vehicle_df.filter(F.isnotnull("timestamp") & is_moving())
        )
        .groupBy(
            *grid_cell_columns(point_from_columns(), cell_deg),
            utc_hour().alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx("speed", [0.5, 0.85, 0.95], 1_000).alias("quantiles"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(["p50", "p85", "p95"])
            }
        )
        .drop("quantiles")
    )


def find_heavy_hitter_devices(
    tables: Mapping[str, DataFrame], inverse_support: int = 100
) -> DataFrame:
    """Find device IDs that account for at least ``1 / inverse_support`` of a table's non-null IDs.

    The first pass keeps ``2 * inverse_support`` Misra-Gries counters per table, which guarantees no
    false negatives regardless of row order. The second pass counts only those candidates individually.
    """
    ids_by_table = {name: df.select("deviceId").dropna() for name, df in tables.items()}
    candidates_df = union_all(
        df.freqItems(["deviceId"], 0.5 / inverse_support).select(
            F.lit(name).alias("table_name"),
            F.explode("deviceId_freqItems").alias("deviceId"),
        )
        for name, df in ids_by_table.items()
    )
    all_ids_df = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in ids_by_table.items()
    )
    # The candidate set is bounded by the number of counters, so it is safe to broadcast.
    lookup_df = candidates_df.withColumn("candidate", F.col("deviceId"))
    return (
        all_ids_df.join(F.broadcast(lookup_df), ["table_name", "deviceId"], "left")
        .groupBy("table_name", F.col("candidate").alias("deviceId"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("table_name"))
        )
        .filter(
            F.isnotnull("deviceId")
            & (F.col("estimated_rows") * inverse_support >= F.col("total_rows"))
        )
    )
