"""Tests for topic ingestion: restarts, failures, late data and orphan files. Malformed payloads are synthetic."""

import shutil
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, GPS, NUMBER, VEHICLE, WEATHER, build_schema
from fleetlake.plans.ingest import delivery_counts
from fleetlake.plans.setups import Setup
from fleetlake.sources.brokers import FolderBroker, MessageTables
from fleetlake.sources.catalog import Database
from fleetlake.streaming.ingest import land_feeds, start_feeds
from fleetlake.streaming.running import StreamFailure
from tests.building import (
    append_parquet_file,
    as_messages,
    payload,
    make_tick,
    write_tables,
)
from tests.comparing import assert_same_rows, plan_of, collect_rows

PROCESSING_TIME_TRIGGER = {"processingTime": "100 milliseconds"}


class FailingVehicleTopic(MessageTables):
    """Broker that raises an error when the vehicle topic's second message is read."""

    def subscribe(self, spark, feed):
        error_expr = F.when(
            F.lit(feed == VEHICLE) & (F.col("msg_offset") > 0),
            F.raise_error("the broker went away"),
        )
        return (
            super()
            .subscribe(spark, feed)
            .withColumn("value", error_expr.otherwise(F.col("value")))
        )


@pytest.fixture
def deliver(tmp_path):
    def publish(*rows: dict) -> FolderBroker:
        append_parquet_file(
            tmp_path / "topics" / "receivers",
            as_messages(GPS, [payload(GPS, row) for row in rows]),
        )
        return FolderBroker(str(tmp_path / "topics"), topics={"gps": "receivers"})

    return publish


def collect_landed_ids(lake, feed=GPS):
    return sorted(
        record_id for (record_id,) in collect_rows(lake.scan(feed).select("id"))
    )


def test_restart_ingests_new_and_late_messages_exactly_once(lake, deliver):
    land_feeds(deliver(make_tick("a", 0), make_tick("a", 9_000)), lake, [GPS])
    initial_files = set(lake.scan(GPS).inputFiles())
    land_feeds(deliver(make_tick("a", 9_030)), lake, [GPS])
    broker = deliver(make_tick("a", 0), make_tick("late", 30), {"id": "timeless"})
    for _ in range(2):
        land_feeds(broker, lake, [GPS])
        assert collect_landed_ids(lake) == [
            "a/0",
            "a/0",
            "a/9000",
            "a/9030",
            "late/30",
            "timeless",
        ]
    assert initial_files < set(lake.scan(GPS).inputFiles())


def test_orphan_file_is_ignored_but_not_deleted(lake, deliver, tmp_path):
    land_feeds(deliver(make_tick("a", 0)), lake, [GPS])
    table_dir = tmp_path / "lake" / "data" / GPS.table
    orphan_file = shutil.copy(
        next(table_dir.glob("part-*.parquet")), table_dir / "part-stray.parquet"
    )
    assert collect_landed_ids(lake) == ["a/0"] and orphan_file.exists()


def test_naive_timestamps_use_given_time_zone_and_date_partitions_use_utc(
    lake, deliver
):
    land_feeds(
        deliver(make_tick("a", 0), {"id": "timeless"}),
        lake,
        [GPS],
        zone="America/Los_Angeles",
        by_day=True,
    )
    partitioned_df = lake.scan(GPS).select("timestamp", "event_date")
    assert_same_rows(
        partitioned_df, [(datetime(2024, 3, 11, 5), date(2024, 3, 11)), (None, None)]
    )
    assert "PartitionFilters: [isnotnull(event_date" in plan_of(
        partitioned_df.filter("event_date = '2024-03-11'")
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_partition_layout_change_is_rejected_without_data_loss(lake, deliver, by_day):
    land_feeds(deliver(make_tick("a", 0)), lake, [GPS], by_day=by_day)
    with pytest.raises(ValueError, match="cannot go on"):
        land_feeds(deliver(make_tick("a", 30)), lake, [GPS], by_day=not by_day)
    land_feeds(deliver(make_tick("a", 60)), lake, [GPS], by_day=by_day)
    assert collect_landed_ids(lake) == ["a/0", "a/30", "a/60"]


@pytest.mark.parametrize("by_day", [False, True])
def test_schema_evolution_updates_catalog_without_rewriting_files(
    lake, tmp_path, by_day
):
    database, stored_files = Database.of(lake), []
    for feed in (GPS, GPS.widened(build_schema(altitude=NUMBER))):
        data_dir = write_tables(
            tmp_path, {}, {GPS: [b'{"id": "a", "timestamp": 1, "altitude": 12.5}']}
        )
        land_feeds(MessageTables(data_dir), lake, [feed], by_day=by_day)
        database.crawl(lake.data_root)
        stored_files.append(set(lake.scan(feed).inputFiles()))
    assert_same_rows(
        database.table(GPS.table).select("id", "altitude"), [("a", None), ("a", 12.5)]
    )
    assert stored_files[0] < stored_files[1]
    with pytest.raises(ValueError, match="already has speed"):
        GPS.widened(build_schema(Speed=NUMBER))


def test_feed_failure_stops_all_streams_and_restart_recovers(spark, lake, tmp_path):
    payloads = {
        feed: [payload(feed, make_tick("a", 0)), payload(feed, make_tick("a", 30))]
        for feed in FEEDS
    }
    data_dir = write_tables(tmp_path, {}, payloads)
    with pytest.raises(StreamFailure, match="the broker went away") as exc_info:
        land_feeds(FailingVehicleTopic(data_dir), lake, trigger=PROCESSING_TIME_TRIGGER)
    assert exc_info.value.stream == VEHICLE.table
    assert not spark.streams.active and collect_landed_ids(lake, VEHICLE) == []

    land_feeds(MessageTables(data_dir), lake)
    assert [collect_landed_ids(lake, feed) for feed in FEEDS] == [["a/0", "a/30"]] * 5


def test_startup_failure_stops_all_streams(spark, lake, deliver):
    with pytest.raises(AnalysisException):
        start_feeds(
            deliver(make_tick("a", 0)),
            lake,
            [GPS, WEATHER],
            trigger=PROCESSING_TIME_TRIGGER,
        )
    assert not spark.streams.active


def test_delivery_counts_sum_all_batches(spark, tmp_path):
    write_tables(tmp_path, {}, {GPS: [b"{}", None], VEHICLE: ["é".encode()]})
    data_dir = write_tables(tmp_path, {}, {GPS: [b"junk"]})
    config = Setup(broker=MessageTables(data_dir, options={"maxFilesPerTrigger": "1"}))
    empty_feed_rows = [(feed.table, 0, 0, 0, False) for feed in FEEDS[2:]]
    expected = [
        ("vehicle_data", 1, 2, 1, False),
        ("gps_data", 3, 6, 2, False),
        *empty_feed_rows,
    ]
    assert collect_rows(delivery_counts(spark, data_dir, config)) == expected


def test_delivery_counts_report_failure_and_exclude_failed_batch(spark, tmp_path):
    data_dir = write_tables(tmp_path, {}, {VEHICLE: [b"{}", b"{}"]})
    counts_df = delivery_counts(
        spark, data_dir, Setup(broker=FailingVehicleTopic(data_dir))
    )
    assert collect_rows(counts_df.filter("failed")) == [("vehicle_data", 0, 0, 0, True)]
