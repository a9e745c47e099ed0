"""Tests for streaming jobs across micro-batches and restarts, including out-of-order and late records."""

import random
from datetime import timedelta

import pytest

from fleetlake.feeds import EMERGENCY, GPS, VEHICLE, WEATHER
from fleetlake.functions.geo import DESTINATION, ORIGIN
from fleetlake.operators.points import points
from fleetlake.plans import live, live_sql
from fleetlake.plans.setups import Setup
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import read_landed_stream
from fleetlake.streaming.joins import (
    enrich_ticks,
    first_deliveries,
    incident_warnings,
    join_complete_ticks,
)
from fleetlake.streaming.journal import ProgressJournal
from fleetlake.streaming.running import LATENESS_S, start_appending
from fleetlake.streaming.sessions import finished_trips, silent_device_alerts
from fleetlake.streaming.sinks import BatchTable
from fleetlake.streaming.tracking import GeofenceAlerts
from fleetlake.streaming.windows import sliding_density
from fleetlake.upkeep.devices import DeviceTable
from tests import awkward_fleet
from tests.building import (
    START,
    at,
    create_df,
    payload,
    plain,
    records,
    make_tick,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows

TOPIC_STREAMING_JOBS = (
    "record_dedup_stream",
    "tick_join_stream",
    "tick_join_stream_left",
    "latest_position",
    "weather_windows",
    "incident_monitor",
    "congestion_alerts_stream",
    "incident_warnings_stream",
    "silent_device_alerts",
)
LAKE_STREAMING_JOBS = ("trip_sessions_stream", "arrival_alerts_stream")
STOP_TIMES = (at(1_500), at(4_000))


def _split_into_arrival_batches(
    rows: list[dict], rng: random.Random
) -> list[list[dict]]:
    """Delay each row randomly within the allowed lateness, then split by arrival time at STOP_TIMES."""
    batches = [[] for _ in range(len(STOP_TIMES) + 1)]
    for row in rows:
        arrival_time = (row["timestamp"] or START) + timedelta(
            seconds=rng.uniform(0, LATENESS_S - 1)
        )
        batches[sum(arrival_time > stop_time for stop_time in STOP_TIMES)].append(row)
    return batches


@pytest.mark.overlapped
@pytest.mark.parametrize("name", TOPIC_STREAMING_JOBS + LAKE_STREAMING_JOBS)
def test_resuming_from_checkpoint_matches_batch_result(spark, tmp_path, name):
    rows_by_feed = awkward_fleet.build_fleet_data()[0]
    rng = random.Random(9)
    job_dir = tmp_path / name
    if name in TOPIC_STREAMING_JOBS:
        write_tables(job_dir, rows_by_feed, {})
    for feed_batches in zip(
        *(_split_into_arrival_batches(rows, rng) for rows in rows_by_feed.values())
    ):
        batch_by_feed = dict(zip(rows_by_feed, feed_batches))
        payloads = {
            feed: [payload(feed, row) for row in rows]
            for feed, rows in batch_by_feed.items()
        }
        data_dir = write_tables(
            job_dir, batch_by_feed if name in LAKE_STREAMING_JOBS else {}, payloads
        )
        result = getattr(live, name)(spark, data_dir, Setup(str(job_dir / "lake")))
    assert assert_matches_sql(result, getattr(live_sql, name.upper()), data_dir)


@pytest.fixture
def run_on(spark, lake, tmp_path):
    """Provide a helper that runs a job once per batch on a shared checkpoint and returns the last result."""

    def run(job, feed, *batches, **config):
        for rows in batches:
            data_dir = write_tables(
                tmp_path, {}, {feed: [payload(feed, row) for row in rows]}
            )
            result = job(spark, data_dir, Setup(lake.root, **config))
        return result

    return run


def test_late_row_does_not_reopen_closed_window(run_on):
    windows_df = run_on(
        live.weather_windows,
        WEATHER,
        [make_tick("a", 0), make_tick("a", 420)],
        [make_tick("late", 1), make_tick("a", 720)],
    )
    assert_same_rows(
        windows_df.select("window_start", "readings"), [(plain(0), 1), (plain(300), 1)]
    )


def test_dropped_late_rows_are_reported(run_on, lake, caplog):
    run_on(
        live.record_dedup_stream,
        GPS,
        [make_tick("fast", 400)],
        [make_tick("a", 0), make_tick("b", 30)],
    )
    assert (
        ProgressJournal(lake, "gps_unique").late_rows == 2
        and "dropped 2 late rows" in caplog.text
    )


def test_max_clock_lead_quarantines_future_rows_without_advancing_watermark(
    spark, run_on, lake
):
    batches = [make_tick("a", 0), make_tick("next-year", 31_536_000)], [
        make_tick("a", 30)
    ]
    deduplicated_df = run_on(
        live.record_dedup_stream, GPS, *batches, max_clock_lead_s=600
    )
    assert_same_rows(deduplicated_df.select("id"), [("a/0",), ("a/30",)])
    quarantined_df = spark.read.parquet(lake.live("gps_unique_set_aside"))
    assert collect_rows(quarantined_df.select("value")) == [
        (payload(GPS, batches[0][1]),)
    ]


@pytest.mark.overlapped
@pytest.mark.parametrize("job", [live.silent_device_alerts, live.trip_sessions_stream])
def test_session_closes_one_microsecond_after_timeout(spark, tmp_path, job):
    event_times = {"over": 0.0004, "on the limit": 0.000401, "newest": 300.000401}
    rows = [
        make_tick(device, seconds, 1.0, 1.0, speed=9.0)
        for device, seconds in event_times.items()
    ]
    payloads = [payload(VEHICLE, row) for row in rows]
    data_dir = write_tables(
        tmp_path / job.__name__, {VEHICLE: rows}, {VEHICLE: payloads}
    )
    assert collect_rows(job(spark, data_dir).select("deviceId")) == [("over",)]


def test_late_position_is_accepted_but_does_not_overwrite_newer_one(run_on):
    batches = [make_tick("a", 9_000, 1.0, 1.0)], [
        make_tick("a", 0, 2.0, 2.0),
        make_tick("b", 0, 3.0, 3.0),
    ]
    latest_df = run_on(live.latest_position, VEHICLE, *batches)
    assert_same_rows(latest_df.select("deviceId", "lat"), [("a", 1.0), ("b", 3.0)])


@pytest.mark.parametrize(
    "job", [first_deliveries, silent_device_alerts, finished_trips, sliding_density]
)
def test_state_is_evicted_after_watermark_passes(spark, lake, tmp_path, job):
    rows = [make_tick(f"car-{n}", n, 30 + n / 10, -117.0) for n in range(200)] + [
        make_tick("last", 9_000, 33.0, -117.0)
    ]
    vehicle_stream = read_landed_stream(
        spark, write_tables(tmp_path, {VEHICLE: rows}, {}), VEHICLE
    )
    query = start_appending(job(vehicle_stream), lake, "results")
    query.awaitTermination()
    state_row_counts = [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert state_row_counts[0] > 200 and state_row_counts[-1] <= 3


@pytest.mark.overlapped
@pytest.mark.parametrize("name", ["whole", "enriched", "warnings"])
def test_join_state_is_evicted_without_new_incidents(spark, tmp_path, name):
    rows = [
        make_tick(
            f"car-{n}",
            n,
            30 + n / 10,
            -117.0,
            type="Fire",
            status="Active",
            incidentId="i",
        )
        for n in range(200)
    ]
    rows.append(make_tick("last", 9_000, 33.0, -117.0, type="None"))
    data_dir = write_tables(
        tmp_path / name, dict.fromkeys([EMERGENCY, VEHICLE], rows), {}
    )
    lake = Lake.at(spark)
    streams = {
        feed: read_landed_stream(spark, data_dir, feed) for feed in (EMERGENCY, VEHICLE)
    }
    if name == "whole":
        query = BatchTable(lake, name, "deviceId STRING").start(
            join_complete_ticks(streams)
        )
    else:
        joined_df = (
            enrich_ticks(streams)
            if name == "enriched"
            else incident_warnings(*streams.values())
        )
        query = start_appending(joined_df, lake, name)
    query.awaitTermination()
    state_row_counts = [
        sum(operator.numRowsTotal for operator in progress.stateOperators)
        for progress in query.recentProgress
    ]
    assert state_row_counts[0] > 200 and state_row_counts[-1] <= 4


def test_replayed_batch_does_not_duplicate_alerts(spark, lake):
    alerts = GeofenceAlerts(lake)
    for batch_id, location in enumerate([DESTINATION, ORIGIN, DESTINATION]):
        for _ in range(2):
            alerts.announce(
                points(records(spark, VEHICLE, [make_tick("a", batch_id, *location)])),
                batch_id,
            )
    assert_same_rows(
        alerts.read().select("event", "visit"),
        [("enter", 1), ("leave", 1), ("enter", 2)],
    )


def test_device_table_writes_deltas_and_expires_only_versions_from_current_run(
    spark, lake
):
    schema = "deviceId STRING, seen INT"
    backing_table = lake.table("seen")
    DeviceTable(backing_table, schema).upsert(create_df(spark, [("parked", 1)], schema))
    device_table = DeviceTable(backing_table, schema, max_layers=2)
    row_counts = []
    for seen, expected_max in [(1, 1), (3, 3), (3, 3), (2, 3), (4, 4)]:
        device_table.upsert(create_df(spark, [("a", seen)], schema))
        assert sorted(collect_rows(device_table.read())) == [
            ("a", expected_max),
            ("parked", 1),
        ]
        row_counts.append(backing_table.read(schema).count())
    assert row_counts == [1, 2, 1, 2, 1]
    assert [int(path.split("v=")[-1]) for path in backing_table.complete_paths()] == [
        6,
        5,
        4,
        3,
        1,
    ]
