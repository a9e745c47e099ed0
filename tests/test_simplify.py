"""Tests comparing track simplification with a recursive Douglas-Peucker reference implementation."""

import math
import random
from itertools import accumulate, groupby

import pytest

from fleetlake.feeds import VEHICLE
from fleetlake.operators.simplify import simplify_tracks
from fleetlake.plans.movement import track_simplify
from fleetlake.plans.shared_sql import TRACK_WINDOW, HOPS
from fleetlake.sources.tables import landed
from tests.building import make_tick, write_tables
from tests.comparing import query_duckdb, assert_same_rows


def _distance_to_segment(point: tuple, start: tuple, end: tuple) -> float:
    (y, x), (y1, x1), (y2, x2) = point[1:], start[1:], end[1:]
    squared_length = (y2 - y1) ** 2 + (x2 - x1) ** 2
    fraction = (
        min(1, max(0, ((y - y1) * (y2 - y1) + (x - x1) * (x2 - x1)) / squared_length))
        if squared_length
        else 0
    )
    return round(
        math.hypot(y - y1 - fraction * (y2 - y1), x - x1 - fraction * (x2 - x1)), 9
    )


def _reference_simplify(track: list[tuple]) -> list[tuple]:
    distances = [_distance_to_segment(point, track[0], track[-1]) for point in track]
    if max(distances) <= 0.001:
        return track[:1] + track[1:][-1:]
    farthest_index = distances.index(max(distances))
    return (
        _reference_simplify(track[: farthest_index + 1])
        + _reference_simplify(track[farthest_index:])[1:]
    )


def _compute_expected_rows(data_dir: str) -> list[tuple]:
    sql = f"SELECT deviceId, count(*) FILTER (NOT plausible) OVER {TRACK_WINDOW}, timestamp, lat, lon FROM {HOPS}"
    expected = []
    for (device, _), rows in groupby(
        sorted(query_duckdb(sql, data_dir)), key=lambda row: row[:2]
    ):
        track = [row[2:] for row in rows]
        expected += [
            (device, *point, track[0][0], len(track))
            for point in _reference_simplify(track)
        ]
    return expected


@pytest.mark.overlapped
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_simplified_tracks_match_reference(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    assert_same_rows(track_simplify(spark, data_dir), _compute_expected_rows(data_dir))


def test_tracks_exceeding_max_span_points_match_reference(spark, tmp_path):
    rng = random.Random(5)
    lon_offsets = accumulate(rng.uniform(-0.002, 0.002) for _ in range(90))
    winding = [
        make_tick("winding", 30 * n, 33 + n / 500, round(-117 + offset, 6))
        for n, offset in enumerate(lon_offsets)
    ]
    straight = [make_tick("straight", 30 * n, 33 + n / 500, -117.0) for n in range(90)]
    out_and_back = [
        make_tick("loop", 30 * n, 33 + min(n, 40, 90 - n) / 500, -117.0)
        for n in range(91)
    ]
    data_dir = write_tables(tmp_path, {VEHICLE: winding + straight + out_and_back}, {})
    assert_same_rows(
        simplify_tracks(landed(spark, data_dir, VEHICLE), max_span_points=40),
        _compute_expected_rows(data_dir),
    )
