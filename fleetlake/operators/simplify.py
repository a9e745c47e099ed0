"""Douglas-Peucker simplification of tracks of any length.

A *track* is a maximal chain of plausible hops. A *span* is a section of a track between two points
that are known to be retained. Spans too long for one task are split at their farthest point (the standard
Douglas-Peucker step) using Spark aggregations. The remaining spans are simplified in batches with NumPy.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.arrays import filter_array_items, concat_ranges
from fleetlake.functions.columns import union_all
from fleetlake.functions.geo import fraction_along, interpolate_point
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.points import POINT_ORDER, points, with_hops
from fleetlake.operators.sequences import SLICE, Measure, with_running_aggregates
from fleetlake.workspace import materialize, materialize_and_count

# Maximum number of points collected into a single row.
MAX_SPAN_POINTS = 10_000
# Distances are quantized to billionths of a degree so that floating-point error does not decide ties.
_STEPS_PER_DEG = 1e9

_SPAN_KEYS = ["deviceId", "span"]


def simplify_tracks(
    vehicle_df: DataFrame,
    tolerance_deg: float = 0.001,
    max_span_points: int = MAX_SPAN_POINTS,
) -> DataFrame:
    """Return the points of each simplified track, with its ``track_start`` and ``track_points``."""
    tolerance = round(tolerance_deg * _STEPS_PER_DEG)
    spans = materialize(_assign_tracks(vehicle_df))
    short_spans = []
    while True:
        span_sizes = spans.groupBy(*_SPAN_KEYS).agg(
            F.count("*").alias("size"), F.max("point").alias("end")
        )
        long_spans, long_span_count = materialize_and_count(
            span_sizes.filter(F.col("size") > max(max_span_points, 2))
        )
        if not long_span_count:
            return _simplify_spans(union_all([*short_spans, spans]), tolerance)
        spans_with_size = lookup_join(spans, long_spans, _SPAN_KEYS, long_span_count)
        short_spans.append(
            spans_with_size.filter(F.isnull("size")).select(spans.columns)
        )
        spans = materialize(
            _split_long_spans(
                spans_with_size.filter(F.isnotnull("size")), long_span_count, tolerance
            )
        )


def _assign_tracks(vehicle_df: DataFrame) -> DataFrame:
    """Label each ``point`` with its ``track`` and initial ``span``, both identified by the track's first point."""
    point = F.struct(*POINT_ORDER)
    hops = with_hops(points(vehicle_df)).select(
        "deviceId", SLICE, *POINT_ORDER, "plausible"
    )
    hops_with_track = with_running_aggregates(
        hops, {"track": Measure(F.max, F.when(~F.col("plausible"), point))}, POINT_ORDER
    )
    return hops_with_track.select(
        "deviceId",
        "track",
        F.lit(None).cast("long").alias("track_points"),
        F.col("track").alias("span"),
        point.alias("point"),
    )


def _split_long_spans(
    long_spans: DataFrame, span_count: int, tolerance: int
) -> DataFrame:
    """Split each span at its farthest point, or keep only its endpoints if that point is within tolerance."""
    point, start, end, farthest = map(F.col, ["point", "span", "end", "farthest"])
    projection = interpolate_point(start, end, fraction_along(point, start, end))
    deviation = F.floor(
        F.hypot(point.lat - projection.lat, point.lon - projection.lon) * _STEPS_PER_DEG
        + 0.5
    )
    candidate = F.when(
        deviation > tolerance, F.struct((-deviation).alias("closeness"), point)
    )
    split_points = long_spans.groupBy(*_SPAN_KEYS).agg(
        F.min(candidate).point.alias("farthest")
    )
    new_spans = (
        F.when(
            (point == start)
            | (point < farthest)
            | (farthest.isNull() & (point == end)),
            F.array(start),
        )
        .when(point == farthest, F.array(start, farthest))
        .when(point > farthest, F.array(farthest))
    )
    return lookup_join(long_spans, split_points, _SPAN_KEYS, span_count).select(
        "deviceId",
        "track",
        F.coalesce("track_points", "size").alias("track_points"),
        F.explode(new_spans).alias("span"),
        "point",
    )


def _simplify_spans(spans: DataFrame, tolerance: int) -> DataFrame:
    """Simplify spans of bounded length and return one row per retained point."""
    line, simplified = F.col("line"), F.col("kept")
    # Consecutive spans share an endpoint, so skip the first point of every span but the track's first.
    start_index = F.when(F.col("span") == F.col("track"), 1).otherwise(2)
    return (
        spans.groupBy(*_SPAN_KEYS, "track", "track_points")
        .agg(F.sort_array(F.collect_list("point")).alias("line"))
        .withColumn(
            "kept",
            filter_array_items(
                line, ["lat", "lon"], partial(_douglas_peucker, tolerance=tolerance)
            ),
        )
        .select(
            "deviceId",
            F.inline(F.slice(simplified, start_index, F.size(simplified))),
            F.col("track.timestamp").alias("track_start"),
            F.coalesce("track_points", F.size(line)).alias("track_points"),
        )
    )


def _douglas_peucker(
    bounds: np.ndarray, lat: np.ndarray, lon: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return the sorted indices of the points to retain in the polylines delimited by consecutive ``bounds``."""
    starts, ends = bounds[:-1], bounds[1:] - 1
    keep_mask = np.zeros(len(lat), dtype=bool)
    keep_mask[starts] = keep_mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        interior, span_offsets = concat_ranges(starts + 1, sizes)
        start = np.repeat(starts, sizes)
        end = np.repeat(ends, sizes)

        dlat = lat[end] - lat[start]
        dlon = lon[end] - lon[start]
        dot = (lat[interior] - lat[start]) * dlat + (lon[interior] - lon[start]) * dlon
        length_squared = dlat * dlat + dlon * dlon
        fraction = np.clip(
            np.divide(
                dot, length_squared, out=np.zeros_like(dot), where=length_squared > 0
            ),
            0,
            1,
        )
        distance = np.hypot(
            lat[interior] - (lat[start] + dlat * fraction),
            lon[interior] - (lon[start] + dlon * fraction),
        )
        deviation = np.floor(distance * _STEPS_PER_DEG + 0.5)

        max_deviation = np.maximum.reduceat(deviation, span_offsets)
        is_farthest = deviation == np.repeat(max_deviation, sizes)
        needs_split = max_deviation > tolerance
        splits = np.minimum.reduceat(
            np.where(is_farthest, interior, len(lat)), span_offsets
        )[needs_split]
        keep_mask[splits] = True
        starts = np.concatenate([starts[needs_split], splits])
        ends = np.concatenate([splits, ends[needs_split]])
    return np.flatnonzero(keep_mask)
