"""Coordinate parsing, great-circle geometry and spatial grid cells.

A *point* is a ``GeoPoint`` or a struct column with ``lat`` and ``lon`` in degrees.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import clamp, expand_struct

EARTH_RADIUS_KM = 6371.0088
KM_PER_DEG = math.radians(EARTH_RADIUS_KM)

CELL = ("cell_y", "cell_x")
CELL_DEG = 0.05

_JSON_NUMBER = r"\s*-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?\s*"
_NUMBER_PAIR = rf"^\s*\[{_JSON_NUMBER},{_JSON_NUMBER}\]\s*$"


class GeoPoint(NamedTuple):
    """Latitude and longitude in degrees, as literals or columns."""

    lat: Column | float
    lon: Column | float


# Endpoints of the fleet's route and the geofence radius used to detect arrival.
ORIGIN = GeoPoint(34.0522, -118.2437)
DESTINATION = GeoPoint(32.7157, -117.1647)
ARRIVAL_RADIUS_KM = 5.0


def point_from_columns() -> GeoPoint:
    """Build a point from the ``lat`` and ``lon`` columns."""
    return GeoPoint(F.col("lat"), F.col("lon"))


def with_position(df: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` parsed from the JSON string in ``location``.

    Both are null unless it is an array of exactly two numbers, within [-90, 90] and [-180, 180] respectively.
    """
    coords_text = F.btrim("location", F.lit("[] \t\r\n"))
    coords = F.struct(
        F.substring_index(coords_text, ",", 1).try_cast("double").alias("lat"),
        F.substring_index(coords_text, ",", -1).try_cast("double").alias("lon"),
    )
    parsed_df = df.select(
        "*", expand_struct(F.when(F.col("location").rlike(_NUMBER_PAIR), coords))
    )
    is_in_range = (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    return parsed_df.withColumns(
        {name: F.when(is_in_range, F.col(name)) for name in GeoPoint._fields}
    )


def filter_valid_positions(df: DataFrame) -> DataFrame:
    """Return the rows that have a valid position, with ``lat`` and ``lon`` added."""
    return with_position(df.filter(F.col("location").isNotNull())).filter(
        F.col("lat").isNotNull()
    )


def _to_radians(point: GeoPoint | Column) -> tuple[Column, Column]:
    return F.radians(F.lit(point.lat)), F.radians(F.lit(point.lon))


def distance_km(start: GeoPoint | Column, end: GeoPoint | Column) -> Column:
    """Return the great-circle (haversine) distance, or null if any coordinate is null."""
    (lat1, lon1), (lat2, lon2) = _to_radians(start), _to_radians(end)
    haversine = (
        F.sin((lat2 - lat1) / 2) ** 2
        + F.cos(lat1) * F.cos(lat2) * F.sin((lon2 - lon1) / 2) ** 2
    )
    # ``least`` caps rounding error for antipodal points, but would turn a null into 1 without this check.
    has_coords = (lat1 + lon1 + lat2 + lon2).isNotNull()
    return F.when(
        has_coords, 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    )


def bearing_deg(start: GeoPoint | Column, end: GeoPoint | Column) -> Column:
    """Return the initial great-circle bearing in degrees clockwise from north, in [0, 360)."""
    (lat1, lon1), (lat2, lon2) = _to_radians(start), _to_radians(end)
    east = F.sin(lon2 - lon1) * F.cos(lat2)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(lon2 - lon1)
    return (F.degrees(F.atan2(east, north)) + 360) % 360


def angle_between(first_deg: Column, second_deg: Column) -> Column:
    """Return the smaller angle between two bearings, in [0, 180]."""
    delta_deg = F.abs(first_deg - second_deg) % 360
    return F.least(delta_deg, 360 - delta_deg)


def cartesian_km(point: GeoPoint | Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``."""
    lat, lon = _to_radians(point)
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def fraction_along(
    point: GeoPoint | Column, start: GeoPoint | Column, end: GeoPoint | Column
) -> Column:
    """Project ``point`` onto a segment in planar lat/lon, returning the fraction from ``start`` (0) to ``end`` (1)."""
    dlat = F.lit(end.lat - start.lat)
    dlon = F.lit(end.lon - start.lon)
    dot_product = (point.lat - start.lat) * dlat + (point.lon - start.lon) * dlon
    fraction = F.try_divide(dot_product, dlat * dlat + dlon * dlon)
    # A zero-length segment produces a null fraction, which is clamped to 0.
    return clamp(fraction, 0, 1)


def interpolate_point(
    start: GeoPoint | Column, end: GeoPoint | Column, fraction: Column
) -> GeoPoint:
    """Linearly interpolate from ``start`` to ``end`` by ``fraction``, in planar lat/lon."""
    return GeoPoint(
        start.lat + (end.lat - start.lat) * fraction,
        start.lon + (end.lon - start.lon) * fraction,
    )


def grid_cell_columns(
    point: GeoPoint | Column, size_deg: float = CELL_DEG, names: tuple[str, str] = CELL
) -> list[Column]:
    """Return the row and column indexes of the grid cell containing ``point``, aliased to ``names``."""
    return [
        F.floor(F.lit(degrees) / size_deg).cast("int").alias(name)
        for degrees, name in zip((point.lat, point.lon), names)
    ]


def encode_cell_id(cell_y: Column, cell_x: Column) -> Column:
    """Encode a grid cell as a single long for use as a join key or set element. IDs sort by row, then column."""
    return cell_y.cast("long") * 2**32 + cell_x
