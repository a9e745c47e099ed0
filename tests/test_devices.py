"""Test device diagnostics on small synthetic fleets with injected faults and hand-computed expected results."""

from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from fleetlake.feeds import GPS, VEHICLE, WEATHER
from fleetlake.operators.untangling import vehicle_tracks
from fleetlake.plans import devices, quality, shared_sql
from tests.building import payload, records, make_tick, write_tables
from tests.comparing import (
    query_duckdb,
    assert_same_rows,
    great_circle_km,
    collect_rows,
)


def test_detects_fast_and_reset_clocks(spark, tmp_path):
    # All four messages have a broker timestamp of second 0.
    rows = [
        make_tick("sound", -5),
        make_tick("fast", 400),
        make_tick("fast", -1),
        make_tick("reset", -1_000_000_000),
    ]
    result = devices.clock_check(
        spark, write_tables(tmp_path, {}, {GPS: [payload(GPS, row) for row in rows]})
    )
    assert_same_rows(
        result,
        [("sound", 1, 0, 0, -5.0), ("fast", 2, 1, 0, 400.0), ("reset", 1, 0, 1, -1e9)],
    )


def test_detects_positive_thermometer_bias(spark, tmp_path):
    rows = [
        make_tick(device, hour * 3_600, 33.01, -117.01, temperature=10.0 + hour + bias)
        for device, bias in {"a": 0, "b": 0, "c": 0, "hot": 6}.items()
        for hour in (0, 1)
    ]
    rows += [
        make_tick("alone", 0, 40.0, -100.0, temperature=30.0),
        make_tick("broken", 0, 33.01, -117.01, temperature=85.0),
    ]
    result = devices.thermometer_bias(
        spark, write_tables(tmp_path, {WEATHER: rows}, {})
    )
    assert_same_rows(
        result, [("hot", 2, 6.0, 0.0), *((device, 2, -2.0, 0.0) for device in "abc")]
    )


def test_reconciliation_distinguishes_missing_altered_and_landed_records(
    spark, tmp_path
):
    landed = make_tick("a", 0, speed=1.0)
    altered = make_tick("a", 30, speed=2.0)
    sent = [
        landed,
        landed,
        altered,
        make_tick("a", 60),
        make_tick("a", 90),
        make_tick("a", 120, id=None),
    ]
    stored = [landed, altered | {"speed": 3.0}, make_tick("older", 0)]
    data_dir = write_tables(
        tmp_path, {GPS: stored}, {GPS: [payload(GPS, row) for row in sent]}
    )
    expected_states = [
        ("landed", 2, 1),
        ("different", 1, 1),
        ("missing", 2, 2),
        ("without_id", 1, 1),
    ]
    assert_same_rows(
        quality.topic_reconciliation(spark, data_dir),
        [(GPS.table, *state) for state in expected_states],
    )


def test_vehicles_sharing_id_and_model_get_separate_tracks(spark):
    def make_track(lon: float, start_s: int, model: str) -> list[dict]:
        steps = [step for step in range(20) if step not in (7, 8)]
        return [
            make_tick(
                "shared",
                start_s + 40 * step,
                33 + step / 200,
                lon,
                speed=50.0,
                model=None if step == 3 else model,
            )
            for step in steps
        ]

    rows = [
        *make_track(-117.0, 0, "Van"),
        *make_track(-117.01, 5, "Van"),
        *make_track(-117.005, 11, "Bus"),
        make_tick("b", 0, 33.0, 0.0),
    ]
    tracks = vehicle_tracks(records(spark, VEHICLE, [*rows, rows[0], {}]))
    sizes = collect_rows(tracks.groupBy("track", "lon").count())
    assert (
        sorted(size for *_, size in sizes) == [1, 18, 18, 18]
        and len({track for track, *_ in sizes}) == 4
    )


@pytest.mark.overlapped
@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_sample_tracks_have_plausible_speeds_high_link_rate_and_single_model(
    spark, data_dirs, tables
):
    rows = collect_rows(devices.shared_id_tracks(spark, data_dirs[tables]))
    tracks = defaultdict(list)
    points_sql = f"SELECT deviceId, timestamp, lat, lon, min(model) FROM {shared_sql.POSITIONS} GROUP BY ALL"
    assert_same_rows(
        [row[:-1] for row in rows], query_duckdb(points_sql, data_dirs[tables])
    )
    for device, *point, track in rows:
        tracks[device, track].append(point)

    link_counts = Counter()
    for (device, _), track in tracks.items():
        assert len({point[-1] for point in track} - {None}) <= 1
        for earlier, later in pairwise(sorted(track)):
            seconds = (later[0] - earlier[0]).total_seconds()
            assert (
                29 <= seconds <= 180
                and great_circle_km(*earlier[1:3], *later[1:3]) <= 250 * seconds / 3_600
            )
            link_counts[device] += 1
    elapsed = shared_sql.seconds("b.timestamp", "a.timestamp")
    linkable_sql = f"""
        SELECT deviceId, count(DISTINCT a) FROM {shared_sql.POINTS} a JOIN {shared_sql.POINTS} b USING (deviceId)
        WHERE {elapsed} BETWEEN 29 AND 180 AND {shared_sql.km("a.lat", "a.lon", "b.lat", "b.lon")} <= {elapsed} / 14.4
        GROUP BY deviceId HAVING count(DISTINCT a) >= 150"""
    assert (
        min(
            link_counts[device] / linkable_count
            for device, linkable_count in query_duckdb(linkable_sql, data_dirs[tables])
        )
        >= 0.95
    )
