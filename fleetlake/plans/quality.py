"""Data quality jobs: audits, repairs and table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import TRAFFIC, VEHICLE, WEATHER, Feed
from fleetlake.functions.payloads import decode
from fleetlake.operators import messages, records, sketches, ticks
from fleetlake.plans.setups import STANDALONE_CONFIG, Setup
from fleetlake.sources import tables
from fleetlake.streaming.running import LATENESS_S
from fleetlake.upkeep import tables as upkeep
from fleetlake.upkeep.merging import MergedFeed
from fleetlake.upkeep.rollups import DailySpeedRollup
from fleetlake.upkeep.snapshots import extract_snapshots


def payload_to_text(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Return the messages from all topics as text, for inspecting raw producer payloads."""
    text_df = messages.as_text(setup.all_messages(spark, data_dir))
    return text_df.select("feed", "partition_id", "msg_offset", "key", "value")


def topic_reconciliation(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Reconcile each topic against the lake, counting landed, missing and mismatched messages."""
    return records.reconcile(
        setup.all_messages(spark, data_dir), tables.read_all_landed(spark, data_dir)
    )


def contract_audit(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Audit producer payloads against the landed schemas for missing, unexpected and mistyped fields."""
    return messages.audit_fields(setup.all_messages(spark, data_dir))


def quarantine(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Write valid records from all topics, quarantine invalid messages, and return the rejects with reasons."""
    rejected_df = upkeep.quarantine(
        setup.all_messages(spark, data_dir), setup.lake(spark)
    )
    value_bytes = F.octet_length("value").cast("long").alias("value_bytes")
    return rejected_df.select(
        "feed", "partition_id", "msg_offset", "reason", value_bytes
    )


def _repaired(
    feed: Feed, spark: SparkSession, data_dir: str, setup: Setup
) -> DataFrame:
    repaired_df = messages.repair(setup.topics(data_dir).read(spark, feed), feed)
    return setup.lake(spark).table(f"{feed.name}_repaired").write(repaired_df)


def feed_repair_weather(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Rebuild the weather table from raw messages, recovering temperatures sent under a misspelt field name."""
    return _repaired(WEATHER, spark, data_dir, setup)


def feed_repair_traffic(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Rebuild the camera table from raw messages, recovering camera IDs sent as strings."""
    return _repaired(TRAFFIC, spark, data_dir, setup)


def late_arrival_audit(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Audit out-of-order messages and offset gaps per topic partition, using the streaming lateness threshold."""
    return messages.disorder(setup.all_messages(spark, data_dir), LATENESS_S)


def approx_delivery_lag(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Estimate device-to-broker latency per feed and day."""
    return messages.delivery_lag(setup.all_messages(spark, data_dir))


def record_dedup(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Deduplicate redelivered vehicle records, writing one row per record ID."""
    return upkeep.deduplicate(
        tables.landed(spark, data_dir, VEHICLE), VEHICLE, setup.lake(spark)
    )


def tick_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete and incomplete ticks across the five feeds, per device and day."""
    return ticks.tick_completeness(tables.read_all_landed(spark, data_dir))


def _read_landed_by_name(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed.table: df for feed, df in tables.read_all_landed(spark, data_dir).items()
    }


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landed column to surface nulls, error codes, bad timestamps and oversized values."""
    return records.profile_columns(_read_landed_by_name(spark, data_dir))


def approx_chatty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter devices with at least 1% of a feed's rows, without computing a count for every device."""
    return sketches.find_heavy_hitter_devices(_read_landed_by_name(spark, data_dir))


def lake_merge_replay(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Upsert the vehicle topic into a copy of the landed table, then replay it to show the merge is idempotent."""
    merged_feed = MergedFeed(setup.lake(spark), VEHICLE)
    messages_df = setup.topics(data_dir).read(spark, VEHICLE)
    merged_feed.start_from(tables.landed(spark, data_dir, VEHICLE))
    merged_feed.merge(messages_df)
    merged_feed.merge(messages_df)
    return merged_feed.read()


def lake_compact_by_day(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Compact the camera feed into daily partitions and return statistics for each partition."""
    table = setup.lake(spark).table("traffic_by_day")
    compacted_df = upkeep.compact_by_day(tables.landed(spark, data_dir, TRAFFIC), table)
    return compacted_df.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.sum(F.coalesce(F.length("snapshot"), F.lit(0))).alias("snapshot_chars"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count_distinct("_metadata.file_name").alias("files"),
    )


def daily_rollup_upsert(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Upsert the vehicle topic into the per-device daily rollup, initialising the table if it does not exist."""
    rollup = DailySpeedRollup(setup.lake(spark))
    rollup.start_from(tables.landed(spark, data_dir, VEHICLE))
    return rollup.update(
        decode(setup.topics(data_dir).read(spark, VEHICLE), VEHICLE.schema)
    )


def snapshot_extract(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Extract inline snapshots into a deduplicated image table and write a camera table that references them."""
    return extract_snapshots(tables.landed(spark, data_dir, TRAFFIC), setup.lake(spark))
