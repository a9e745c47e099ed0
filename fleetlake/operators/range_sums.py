"""Exact counts and sums of the readings near each probe, without enumerating every pair.

In sparse traffic, each probe is joined directly to its readings. In dense traffic that join would be
quadratic in fleet size, so the map is split into grid cells that shrink as density grows. Cells fully
inside a probe's radius are aggregated from running totals, with one lookup at each end of a time
span. Only the readings in boundary cells are checked individually.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import seconds_between, add_seconds
from fleetlake.functions.columns import clamp
from fleetlake.functions.geo import (
    CELL,
    KM_PER_DEG,
    grid_cell_columns,
    point_from_columns,
)
from fleetlake.operators.proximity import SearchBounds, join_nearby
from fleetlake.operators.sequences import Measure, with_running_aggregates
from fleetlake.tuning import BLOCK_ROWS
from fleetlake.workspace import materialize

# Named half-open time intervals [start, end), as offsets in seconds from the probe's timestamp.
Spans = Mapping[str, tuple[int, int]]

_MIN_CELLS_PER_RADIUS = 4
# Decimal sums avoid rounding errors, so pairwise sums and running totals give identical results.
_EXACT_DECIMAL_TYPE = "decimal(28, 12)"


def sum_nearby_readings(
    probes: DataFrame,
    readings: DataFrame,
    value_col: str,
    radius_km: float,
    spans: Spans,
) -> DataFrame:
    """Return the ``count`` of readings within the radius and their ``value_col`` ``total``, per probe and ``span``.

    Spans with no readings are omitted. Both inputs need ``timestamp``, ``lat`` and ``lon``. Probes must
    be distinct, and spans must not overlap.
    """
    starts, ends = zip(*spans.values())
    bounds = SearchBounds(
        radius_km, before_s=max(-min(starts), 0), after_s=max(*ends, 0)
    )
    readings = materialize(
        readings.select(
            "timestamp",
            "lat",
            "lon",
            F.col(value_col).cast(_EXACT_DECIMAL_TYPE).alias("value"),
        )
    )
    density_ratio = bounds.typical_crowd(readings) / BLOCK_ROWS.of(readings)
    if density_ratio <= 1:
        partial_sums = _partial_sums_from_pairs(
            join_nearby(probes, readings, bounds), probes.columns, spans
        )
    else:
        # This cell size balances the number of interior cells against the readings in boundary cells.
        cell_km = radius_km / (_MIN_CELLS_PER_RADIUS * math.sqrt(density_ratio))
        readings = readings.select(
            "*", *grid_cell_columns(point_from_columns(), cell_km / KM_PER_DEG)
        )
        cells = materialize(
            _find_overlapping_cells(probes, readings, radius_km, cell_km)
        )
        boundary_pairs = join_nearby(
            cells.filter(~F.col("is_inside")), readings, bounds, same=CELL
        )
        interior_sums = _partial_sums_from_running_totals(
            cells.filter("is_inside"), probes.columns, readings, spans
        )
        partial_sums = _partial_sums_from_pairs(
            boundary_pairs, probes.columns, spans
        ).unionByName(interior_sums)
    return _merge_partial_sums(partial_sums, probes.columns).withColumn(
        "total", F.col("total").cast("double")
    )


def _merge_partial_sums(partial_sums: DataFrame, probe_cols: list[str]) -> DataFrame:
    agg_exprs = [
        F.sum("count").alias("count"),
        F.sum("total").cast(_EXACT_DECIMAL_TYPE).alias("total"),
    ]
    return (
        partial_sums.groupBy(*probe_cols, "span")
        .agg(*agg_exprs)
        .filter(F.col("count") > 0)
    )


def _partial_sums_from_pairs(
    pairs: DataFrame, probe_cols: list[str], spans: Spans
) -> DataFrame:
    offset_s = seconds_between("timestamp", "near_timestamp")
    span = F.coalesce(
        *(
            F.when((offset_s >= start) & (offset_s < end), name)
            for name, (start, end) in spans.items()
        )
    )
    partial_sums = pairs.select(
        *probe_cols,
        span.alias("span"),
        F.lit(1).alias("count"),
        F.col("near_value").alias("total"),
    )
    return partial_sums.filter(F.isnotnull("span"))


def _find_overlapping_cells(
    probes: DataFrame, readings: DataFrame, radius_km: float, cell_km: float
) -> DataFrame:
    """Pair each probe with the non-empty cells its radius may overlap; ``is_inside`` flags full containment."""
    # Every point in a cell is within half a diagonal of the cell's centre.
    margin_km = cell_km * math.sqrt(0.5) * (1 + 1e-6)
    lat, lon = ((F.col(axis) + 0.5) * (cell_km / KM_PER_DEG) for axis in CELL)
    dummy_timestamp = F.timestamp_seconds(F.lit(0))
    cells = readings.select(*CELL).distinct()
    centres = cells.withColumns(
        {"lat": clamp(lat, -90, 90), "lon": lon, "timestamp": dummy_timestamp}
    )
    spatial_probes = probes.withColumns(
        {"probed_at": F.col("timestamp"), "timestamp": dummy_timestamp}
    )
    return (
        join_nearby(spatial_probes, centres, SearchBounds(radius_km + margin_km))
        .withColumns(
            {
                "timestamp": F.col("probed_at"),
                **{axis: F.col(f"near_{axis}") for axis in CELL},
            }
        )
        .select(
            *probes.columns,
            *CELL,
            (F.col("distance_km") <= radius_km - margin_km).alias("is_inside"),
        )
    )


def _partial_sums_from_running_totals(
    interior_cells: DataFrame, probe_cols: list[str], readings: DataFrame, spans: Spans
) -> DataFrame:
    """Sum interior cells by subtracting the running totals at each span's start from those at its end."""

    def build_endpoint(name: str, offset_s: int, is_end: bool) -> Column:
        timestamp = add_seconds("timestamp", offset_s)
        return F.struct(
            timestamp.alias("timestamp"),
            F.lit(name).alias("span"),
            F.lit(is_end).alias("is_end"),
        )

    endpoints = [
        build_endpoint(name, span[is_end], is_end)
        for name, span in spans.items()
        for is_end in (False, True)
    ]
    lookups = interior_cells.select(
        *CELL, F.struct(*probe_cols).alias("probe"), F.inline(F.array(*endpoints))
    )
    reading_sums = readings.groupBy(*CELL, "timestamp").agg(
        F.count("*").alias("count"), F.sum("value").alias("total")
    )
    # Lookups sort before readings with the same timestamp, so they include only strictly earlier readings.
    combined = lookups.unionByName(reading_sums, allowMissingColumns=True).withColumn(
        "is_reading", F.isnull("span")
    )
    measures = {name: Measure(F.sum, F.col(name)) for name in ("count", "total")}
    endpoint_totals = with_running_aggregates(
        combined, measures, ["timestamp", "is_reading"], CELL
    ).filter(~F.col("is_reading"))
    signed_totals = (
        F.when(F.col("is_end"), F.col(name)).otherwise(-F.col(name)).alias(name)
        for name in measures
    )
    return _merge_partial_sums(
        endpoint_totals.select("probe.*", "span", *signed_totals), probe_cols
    )
