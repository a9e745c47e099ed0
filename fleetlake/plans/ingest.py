"""Jobs that publish records to topics and ingest topics into the lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetlake.feeds import (
    EMERGENCY,
    FEEDS,
    GPS,
    NUMBER,
    TEXT,
    TICK_KEY,
    TIME,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    Feed,
    build_schema,
)
from fleetlake.functions.columns import union_all
from fleetlake.functions.geo import with_position
from fleetlake.functions.payloads import decode
from fleetlake.operators.records import summarize_landed_feeds
from fleetlake.plans.setups import STANDALONE_CONFIG, Setup
from fleetlake.sources import tables
from fleetlake.sources.brokers import FolderBroker
from fleetlake.streaming.ingest import land_feeds, start_feeds
from fleetlake.streaming.publish import publish_readings, start_republishing
from fleetlake.streaming.running import StreamFailure, supervise
from fleetlake.streaming.tally import DeliveryTally
from fleetlake.workspace import new_checkpoint_path

log = logging.getLogger(__name__)


def ingest_all_feeds(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Ingest all five topics concurrently and summarise the landed data for each feed."""
    lake = setup.lake(spark)
    land_feeds(setup.topics(data_dir), lake, trigger=setup.trigger)
    return summarize_landed_feeds({feed: lake.scan(feed) for feed in FEEDS})


def _ingest(
    feed: Feed, spark: SparkSession, data_dir: str, setup: Setup, by_day: bool = False
) -> DataFrame:
    lake = setup.lake(spark)
    land_feeds(
        setup.topics(data_dir), lake, [feed], trigger=setup.trigger, by_day=by_day
    )
    return lake.scan(feed)


def ingest_vehicle(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Ingest the vehicle topic: position, speed and vehicle attributes."""
    return _ingest(VEHICLE, spark, data_dir, setup)


def ingest_gps(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Ingest the GPS topic: the receiver's speed and heading, and the vehicle type."""
    return _ingest(GPS, spark, data_dir, setup)


def ingest_traffic(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Ingest the traffic camera topic, including full snapshot payloads."""
    return _ingest(TRAFFIC, spark, data_dir, setup)


def ingest_weather(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Ingest the weather and air quality topic."""
    return _ingest(WEATHER, spark, data_dir, setup)


def ingest_emergency(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Ingest the emergency topic, including ticks with no incident."""
    return _ingest(EMERGENCY, spark, data_dir, setup)


def ingest_by_day(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Ingest the vehicle topic, partitioning the output by ``event_date`` to enable partition pruning."""
    return _ingest(VEHICLE, spark, data_dir, setup, by_day=True)


def delivery_counts(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Ingest all topics and report each stream's delivery counts and failure status without scanning the lake."""
    with DeliveryTally(spark) as delivery_metrics:
        queries = start_feeds(
            setup.topics(data_dir), setup.lake(spark), trigger=setup.trigger
        )
        try:
            supervise(queries)
        except StreamFailure as failure:
            log.error("%s", failure)
        return delivery_metrics.report(queries).drop("error")


def publish_feeds(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Publish sensor readings to the five topics, then read the topics back and return the main message fields."""
    broker = setup.broker or FolderBroker(new_checkpoint_path(spark, "topics"))
    publish_readings(tables.sensor_readings(spark, data_dir), broker)
    detail_schema = build_schema(
        speed=NUMBER,
        make=TEXT,
        vehicleType=TEXT,
        cameraId=TEXT,
        temperation=NUMBER,
        incidentId=TEXT,
        description=TEXT,
    )
    payload_schema = StructType(
        [
            *build_schema(deviceId=TEXT, timestamp=TIME, location=ArrayType(NUMBER)),
            *detail_schema,
        ]
    )
    messages = union_all(broker.read(spark, feed) for feed in FEEDS)
    return decode(
        messages, payload_schema, keep=["topic", F.col("key").cast("string")]
    ).select(
        "topic",
        "key",
        *TICK_KEY,
        F.get("location", 0).alias("lat"),
        F.get("location", 1).alias("lon"),
        *detail_schema.fieldNames(),
    )


def lake_republish(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Replay the landed vehicle feed to its topic, then read the topic back and return the decoded messages."""
    lake = setup.lake(spark)
    broker = setup.broker or FolderBroker(f"{lake.root}/topics")
    records = tables.read_landed_stream(spark, data_dir, VEHICLE)
    supervise(
        {
            VEHICLE.table: start_republishing(
                records, VEHICLE, broker, lake, setup.trigger
            )
        }
    )
    payload_schema = build_schema(
        **{field.name: field.dataType for field in VEHICLE.schema} | {"timestamp": TEXT}
    )
    published_df = decode(
        broker.read(spark, VEHICLE),
        payload_schema,
        keep=["topic", F.col("key").cast("string")],
    )
    return with_position(published_df).select(
        *("topic", "key", "id", "deviceId"),
        F.col("timestamp").alias("timestamp_text"),
        *("lat", "lon", "speed", "direction", "make", "model", "year", "fuelType"),
    )
