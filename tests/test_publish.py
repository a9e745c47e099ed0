"""Tests for publishing to topics: message formats and delivery failure handling."""

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from fleetlake.feeds import FEEDS, GPS, VEHICLE
from fleetlake.plans.ingest import lake_republish, publish_feeds
from fleetlake.plans.setups import Setup
from fleetlake.plans.shared_sql import utc
from fleetlake.sources.brokers import FolderBroker
from fleetlake.streaming.publish import (
    DeliveryFailure,
    publish_readings,
    relay_readings,
)
from fleetlake.streaming.running import StreamFailure
from tests.building import (
    READING_SCHEMA,
    append_parquet_file,
    at,
    make_tick,
    write_tables,
)
from tests.comparing import query_duckdb, assert_same_rows, collect_rows

# Synthetic test data.
READING = {
    "reading_id": 1,
    "deviceId": "täxi ",
    "timestamp": at(0.000001),
    "latitude": 33.5,
    "speed": 30.0,
    "gpsSpeed": 31.5,
    "direction": "North",
    "year": 2020,
    "cameraId": "007",
    "temperature": -99.9,
    "type": "None",
    "description": 'a "b"\\\n渋滞',
}


@pytest.fixture
def readings(spark):
    return spark.createDataFrame(pa.Table.from_pylist([READING], READING_SCHEMA))


def test_reading_is_published_to_each_topic_in_its_feed_format(
    spark, readings, tmp_path
):
    broker = FolderBroker(str(tmp_path))
    assert publish_readings(readings, broker) == {feed.table: 1 for feed in FEEDS}
    location_field = {"location": [33.5, None]}
    fields_by_feed = {
        "vehicle": location_field | {"speed": 30.0, "direction": "North", "year": 2020},
        "gps": {"speed": 31.5, "direction": "North", "vehicleType": "private"},
        "traffic": location_field | {"cameraId": "007"},
        "weather": location_field | {"temperation": -99.9},
        "emergency": location_field
        | {"type": "None", "description": READING["description"]},
    }
    for feed in FEEDS:
        ((key, value, topic),) = collect_rows(
            broker.read(spark, feed).select("key", "value", "topic")
        )
        common_fields = {
            "id": str(uuid.UUID(key.decode())),
            "deviceId": "täxi ",
            "timestamp": "2024-03-10T22:00:00.000001",
        }
        null_fields = dict.fromkeys(set(feed.columns) - {"temperature", "humidity"})
        assert (
            topic == feed.table
            and json.loads(value)
            == null_fields | common_fields | fields_by_feed[feed.name]
        )


def test_publishing_twice_reuses_ids_for_downstream_deduplication(
    spark, readings, tmp_path
):
    broker = FolderBroker(str(tmp_path))
    for _ in range(2):
        publish_readings(readings, broker)
    first, second = collect_rows(broker.read(spark, GPS))
    assert first == second


def test_failed_topic_is_reported_without_blocking_other_topics(readings, tmp_path):
    (tmp_path / GPS.table).write_text("a file where the topic's folder should be")
    with pytest.raises(DeliveryFailure) as exc_info:
        publish_readings(readings, FolderBroker(str(tmp_path)))
    assert list(exc_info.value.errors) == [GPS.table]
    assert exc_info.value.delivered == {feed.table: 1 for feed in FEEDS if feed != GPS}


def test_all_readings_round_trip_through_every_topic(spark, sample_dir):
    published_df = publish_feeds(spark, sample_dir)
    location_columns = "latitude AS lat, longitude AS lon"
    columns_by_topic = {
        "vehicle_data": f"{location_columns}, speed, make",
        "gps_data": "gpsSpeed AS speed, coalesce(vehicleType, 'private') AS vehicleType",
        "traffic_data": f"{location_columns}, cameraId",
        "weather_data": f"{location_columns}, temperature",
        "emergency_data": f"{location_columns}, incidentId, description",
    }
    expected_sql = " UNION ALL BY NAME ".join(
        f"SELECT '{topic}' AS topic, deviceId, {utc('timestamp')} AS timestamp, {columns} FROM sensor_readings"
        for topic, columns in columns_by_topic.items()
    )
    assert_same_rows(published_df.drop("key"), query_duckdb(expected_sql, sample_dir))
    assert published_df.select("key").distinct().count() == published_df.count()


def test_republish_resumes_with_only_new_rows(spark, lake, tmp_path):
    for row in (make_tick("a", 0), make_tick("b", 0)):
        republished_df = lake_republish(
            spark, write_tables(tmp_path, {VEHICLE: [row]}, {}), Setup(lake.root)
        )
    assert_same_rows(republished_df.select("key"), [("a/0",), ("b/0",)])


def test_long_running_relay_ingests_readings_until_publish_fails(spark, lake, tmp_path):
    input_dir = tmp_path / "readings"
    broker = FolderBroker(str(tmp_path / "topics"))
    append_parquet_file(input_dir, pa.Table.from_pylist([READING], READING_SCHEMA))
    with ThreadPoolExecutor() as pool:
        relay_future = pool.submit(
            relay_readings,
            str(input_dir),
            broker,
            lake,
            {"processingTime": "500 milliseconds"},
        )
        try:
            while (
                len(spark.streams.active) < 2 * len(FEEDS) and not relay_future.done()
            ):
                time.sleep(0.1)
            for query in 2 * spark.streams.active:
                query.processAllAvailable()
            assert [lake.scan(feed).count() for feed in FEEDS] == [1] * len(FEEDS)
        finally:
            # Write an intentionally corrupt file so that the relay fails and stops.
            (input_dir / "damaged.parquet").write_text("no readings")
        with pytest.raises(StreamFailure, match="_publish failed"):
            relay_future.result(timeout=120)
    assert not spark.streams.active
