"""Tests for location parsing, great-circle geometry and UTC time arithmetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.clock import is_weekend, period_start, utc_date, utc_hour
from fleetlake.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEG,
    GeoPoint,
    bearing_deg,
    grid_cell_columns,
    distance_km,
    with_position,
)
from tests.building import create_df
from tests.comparing import collect_rows

VALID_LOCATIONS = {
    "[33.5,-117.25]": (33.5, -117.25),
    " [ -90 , 180.0 ] ": (-90.0, 180.0),
    "[1e1,-0.5E-1]": (10.0, -0.05),
}
MALFORMED_LOCATIONS = [
    "no fix",
    "[]",
    "[1]",
    "[1,2,3]",
    "[null,1]",
    '["1","2"]',
    "[NaN,0]",
    "[[1,2]]",
    None,
]
INVALID_LOCATIONS = [*MALFORMED_LOCATIONS, "[90.1,0]", "[0,-181]"]


def test_with_position_parses_only_valid_coordinate_pairs(spark):
    locations_df = create_df(
        spark,
        [(text,) for text in [*VALID_LOCATIONS, *INVALID_LOCATIONS]],
        "location STRING",
    )
    parsed = {
        text: (lat, lon) for text, lat, lon in collect_rows(with_position(locations_df))
    }
    assert parsed == VALID_LOCATIONS | dict.fromkeys(INVALID_LOCATIONS, (None, None))


@pytest.mark.parametrize(
    ("start", "end", "km", "bearing"),
    [
        (GeoPoint(0.0, 0.0), GeoPoint(1.0, 0.0), KM_PER_DEG, 0),
        (GeoPoint(0.0, 179.5), GeoPoint(0.0, -179.5), KM_PER_DEG, 90),
        (GeoPoint(0.0, 0.0), GeoPoint(0.0, -90.0), 90 * KM_PER_DEG, 270),
        (GeoPoint(-89.0, 0.0), GeoPoint(-89.0, 180.0), 2 * KM_PER_DEG, 180),
    ],
)
def test_distance_and_bearing(spark, start, end, km, bearing):
    (actual,) = collect_rows(
        spark.range(1).select(distance_km(start, end), bearing_deg(start, end))
    )
    assert actual == pytest.approx((km, bearing))


def test_distance_handles_antipodes_and_null_coordinates(spark):
    start = GeoPoint(33.3, 10.0)
    null_point = GeoPoint(F.lit(None).cast("double"), 0.0)
    (actual,) = collect_rows(
        spark.range(1).select(
            distance_km(start, GeoPoint(-33.3, -170.0)), distance_km(start, null_point)
        )
    )
    assert actual == (pytest.approx(math.pi * EARTH_RADIUS_KM), None)


def test_grid_cells_floor_positive_and_negative_coordinates(spark):
    assert collect_rows(
        spark.range(1).select(grid_cell_columns(GeoPoint(0.01, -0.01)))
    ) == [(0, -1)]


def test_time_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        (datetime(2024, 3, 10, 0, 4, 59, 999_999, UTC),),
        (datetime(1969, 12, 31, 23, 59, tzinfo=UTC),),
    ]
    columns = [utc_date(), utc_hour(), is_weekend(), period_start("timestamp", 300)]
    assert collect_rows(
        create_df(spark, timestamps, "timestamp TIMESTAMP").select(columns)
    ) == [
        (date(2024, 3, 10), 0, True, datetime(2024, 3, 10)),
        (date(1969, 12, 31), 23, False, datetime(1969, 12, 31, 23, 55)),
    ]
