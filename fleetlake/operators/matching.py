"""Map matching: assign each point of a trip to a road.

The nearest road is often wrong at intersections or where roads run in parallel. Following the hidden
Markov model of Newson and Krumm (2009), each trip is matched to the road sequence with the minimum
total cost. The emission cost is based on a point's distance from its road. The transition cost is low
between connected roads and high otherwise. This module generates each point's candidates, and
``viterbi`` selects among them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import HOUR_S, utc_hour
from fleetlake.functions.geo import (
    CELL,
    KM_PER_DEG,
    GeoPoint,
    bearing_deg,
    grid_cell_columns,
    fraction_along,
    point_from_columns,
    interpolate_point,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.points import POINT_COLUMNS, POINT_ORDER
from fleetlake.operators.roads import ROAD_CELL_DEG, course_deg
from fleetlake.operators.sequences import SLICE, Measure, with_running_aggregates
from fleetlake.operators.viterbi import (
    POINTS_PER_CHUNK,
    Candidates,
    select_viterbi_path,
)
from fleetlake.workspace import materialize_and_count

# Penalty for heading perpendicular to a road, expressed as an equivalent distance from it.
CROSSING_KM = 0.1


def snap_trips(
    hops_df: DataFrame,
    edges_df: DataFrame,
    cell_deg: float = ROAD_CELL_DEG,
    piece_points: int = POINTS_PER_CHUNK,
) -> DataFrame:
    """Return each point with its ``trip_start``, matched ``road``, snapped position and ``offset_km``.

    ``hops_df`` is the output of ``with_hops``, and ``edges_df`` holds the edges of a ``RoadNetwork``.
    Points with no nearby road, such as GPS outliers, have null road columns. ``hop_km`` and ``hop_s``
    describe the hop ending at the point, if it is plausible. The chunk size ``piece_points`` affects
    only how the work is distributed, not the result.
    """
    hop_columns = [
        F.when(F.col("plausible"), F.col(name)).alias(name)
        for name in ("hop_km", "hop_s")
    ]
    running_aggregates = {
        "trip_start": Measure(F.max, F.when(F.col("starts_trip"), F.col("timestamp"))),
        "position": Measure(F.sum, F.lit(1)),
    }
    points_df = hops_df.select(
        *POINT_COLUMNS,
        SLICE,
        *hop_columns,
        course_deg().alias("course"),
        F.isnull("previous").alias("starts_trip"),
    )
    numbered_df = with_running_aggregates(
        points_df, running_aggregates, POINT_ORDER
    ).select("*", *grid_cell_columns(point_from_columns(), cell_deg))
    edge_index_df, index_row_count = materialize_and_count(
        _index_edges_by_cell(edges_df, cell_deg)
    )
    candidates_df = _with_emission_cost(
        lookup_join(numbered_df, edge_index_df, CELL, index_row_count)
    )

    match = F.struct(
        "trip_start",
        *POINT_ORDER,
        "road",
        "road_lat",
        "road_lon",
        "offset_km",
        "hop_km",
        "hop_s",
    )
    candidates_df = candidates_df.select(
        "deviceId",
        "position",
        F.isnotnull("hop_s").alias("follows"),
        # A point with no nearby road gets one placeholder candidate, equidistant from all others.
        *(F.coalesce(name, F.lit(0)).alias(name) for name in Candidates._fields),
        match.alias("match"),
    )
    return select_viterbi_path(candidates_df, piece_points).select(
        "deviceId", "match.*"
    )


def road_speeds(snapped_df: DataFrame) -> DataFrame:
    """Return the vehicle count, distance driven and average speed per road and hour of day."""
    return (
        snapped_df.filter(F.isnotnull("road") & F.isnotnull("hop_s"))
        .groupBy("road", utc_hour().alias("hour_of_day"))
        .agg(
            F.count_distinct("deviceId").alias("vehicles"),
            F.sum("hop_km").alias("driven_km"),
            (F.sum("hop_km") / F.sum("hop_s") * HOUR_S).alias("speed_kmh"),
        )
    )


def _index_edges_by_cell(edges_df: DataFrame, cell_deg: float) -> DataFrame:
    """Add each edge's ``bearing`` and replicate the edge to every grid cell within half a cell of its bounding box."""
    start, end = F.col("start"), F.col("end")
    indexed_df = edges_df.select(
        "road",
        "from_end",
        "to_end",
        start,
        end,
        bearing_deg(start, end).alias("bearing"),
    )
    for name, axis in zip(CELL, GeoPoint._fields):
        low, high = (
            bound(start[axis], end[axis]) / cell_deg for bound in (F.least, F.greatest)
        )
        cells = F.sequence(
            F.floor(low - 0.5).cast("int"), F.floor(high + 0.5).cast("int")
        )
        indexed_df = indexed_df.withColumn(name, F.explode(cells))
    return indexed_df


def _with_emission_cost(candidates_df: DataFrame) -> DataFrame:
    """Add the closest position on the edge and the emission ``cost`` to each point-edge pair."""

    def scale_longitude(point: GeoPoint | Column) -> GeoPoint:
        return GeoPoint(point.lat, point.lon * F.col("lon_scale"))

    start, end = F.col("start"), F.col("end")
    projected_point = interpolate_point(start, end, F.col("fraction"))
    offset = scale_longitude(
        GeoPoint(F.col("road_lat") - F.col("lat"), F.col("road_lon") - F.col("lon"))
    )
    heading_mismatch = F.coalesce(
        F.abs(F.sin(F.radians(F.col("course") - F.col("bearing")))), F.lit(0.0)
    )
    return (
        candidates_df.withColumn("lon_scale", F.cos(F.radians("lat")))
        .withColumn(
            "fraction",
            fraction_along(*map(scale_longitude, (point_from_columns(), start, end))),
        )
        .withColumns({"road_lat": projected_point.lat, "road_lon": projected_point.lon})
        .withColumn("offset_km", KM_PER_DEG * F.hypot(*offset))
        .withColumn("cost", F.col("offset_km") + CROSSING_KM * heading_mismatch)
    )
