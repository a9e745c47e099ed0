"""Publish wide sensor readings or landed feeds as keyed JSON messages."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import (
    FEEDS,
    GPS,
    MISSPELLED_FIELDS,
    READING_SCHEMA,
    UNSENT_FIELDS,
    Feed,
)
from fleetlake.functions.geo import with_position
from fleetlake.functions.payloads import encode
from fleetlake.session import run_concurrently
from fleetlake.sources.brokers import Broker
from fleetlake.sources.files import stream_parquet
from fleetlake.sources.lake import Lake
from fleetlake.streaming.ingest import start_feeds
from fleetlake.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start,
    starting_together,
    supervise,
)

log = logging.getLogger(__name__)

DEFAULT_VEHICLE_TYPE = "private"


class DeliveryFailure(RuntimeError):
    """Raised when delivery to any topic fails. ``errors`` and ``delivered`` counts are keyed by topic."""

    def __init__(
        self, errors: Mapping[str, Exception], delivered_counts: Mapping[str, int]
    ):
        super().__init__(f"Delivery failed for {', '.join(errors)}")
        self.errors = dict(errors)
        self.delivered = dict(delivered_counts)


def _record_id(feed: Feed) -> Column:
    """Build a deterministic, name-based UUID. Task retries resend the same ids, so consumers can deduplicate."""
    name = F.concat_ws(
        "/", F.lit(feed.table), "reading_id", "deviceId", F.unix_micros("timestamp")
    )
    return F.regexp_replace(
        F.md5(name), "^(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-"
    )


def build_feed_records(readings_df: DataFrame, feed: Feed) -> DataFrame:
    """Project wide readings onto the payload schema that trackers send for ``feed``."""
    derived_columns = {
        "id": _record_id(feed),
        "location": F.array("latitude", "longitude"),
        "speed": F.col("gpsSpeed" if feed == GPS else "speed"),
        "vehicleType": F.coalesce("vehicleType", F.lit(DEFAULT_VEHICLE_TYPE)),
    }
    payload_fields = [name for name in feed.columns if name not in UNSENT_FIELDS]
    return readings_df.select(
        *(
            derived_columns.get(name, F.col(name)).alias(
                MISSPELLED_FIELDS.get(name, name)
            )
            for name in payload_fields
        )
    )


def publish_readings(
    readings_df: DataFrame, broker: Broker, key: str = "id"
) -> dict[str, int]:
    """Publish one message per reading to each of the five topics, and return message counts by topic.

    A failure on one topic does not block the others; ``DeliveryFailure`` is raised after all have been attempted.
    Use ``key="deviceId"`` to keep each device's messages in one topic partition.
    """
    delivered_counts, errors = {}, {}

    def publish_feed(feed: Feed) -> None:
        topic = broker.topic(feed)
        observation = Observation()
        messages_df = encode(build_feed_records(readings_df, feed), key).observe(
            observation, F.count("*").alias("messages")
        )
        try:
            broker.send(messages_df, feed)
        except (PySparkException, Py4JJavaError) as error:
            log.error("Delivery to %s failed: %s", topic, error)
            errors[topic] = error
        else:
            delivered_counts[topic] = observation.get["messages"]

    run_concurrently(readings_df.sparkSession, publish_feed, FEEDS)
    if errors:
        raise DeliveryFailure(errors, delivered_counts) from next(iter(errors.values()))
    return delivered_counts


def start_publishing(
    readings_df: DataFrame,
    broker: Broker,
    lake: Lake,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    key: str = "id",
) -> dict[str, StreamingQuery]:
    """Stream readings to the five topics at least once. A crash can cause redelivery; a clean stop does not.

    Each topic has its own query and checkpoint, named ``<feed>_publish``.
    """
    with starting_together() as queries:
        for feed in FEEDS:
            name, writer = f"{feed.name}_publish", broker.stream_writer(
                encode(build_feed_records(readings_df, feed), key), feed
            )
            queries[name] = start(lake.spark, writer, lake.checkpoint(name), trigger)
    return queries


def relay_readings(
    readings_dir: str,
    broker: Broker,
    lake: Lake,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    key: str = "id",
) -> None:
    """Incrementally publish the readings in ``readings_dir`` and ingest them into the lake.

    By default, publish all available readings, ingest them, and return. With any other trigger,
    publishing and ingestion run concurrently and indefinitely. A delivery failure stops both and
    raises a ``StreamFailure`` identifying the failed query.
    """
    readings_df = stream_parquet(lake.spark, readings_dir, READING_SCHEMA)
    with starting_together() as queries:
        queries |= start_publishing(readings_df, broker, lake, trigger, key)
        if trigger == AVAILABLE_NOW_TRIGGER:
            supervise(queries)
        queries |= start_feeds(broker, lake, trigger=trigger)
    supervise(queries)


def build_replay_messages(records_df: DataFrame) -> DataFrame:
    """Encode landed records as messages for replay. Rows with a null id have no message key and are dropped."""
    keyed_df = records_df.filter(F.col("id").isNotNull())
    if "location" in records_df.columns:
        location_array = F.when(F.col("lat").isNotNull(), F.array("lat", "lon"))
        keyed_df = (
            with_position(keyed_df)
            .withColumn("location", location_array)
            .select(records_df.columns)
        )
    return encode(keyed_df)


def start_republishing(
    records_df: DataFrame,
    feed: Feed,
    broker: Broker,
    lake: Lake,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Republish a stream of landed records to the feed's topic, at least once across restarts."""
    writer = broker.stream_writer(build_replay_messages(records_df), feed)
    return start(lake.spark, writer, lake.checkpoint(f"{feed.name}_republish"), trigger)
