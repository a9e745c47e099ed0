"""Stream-stream joins and streaming deduplication. State is evicted as the watermark advances."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY, Feed
from fleetlake.functions.columns import all_not_null, is_active, is_incident
from fleetlake.operators.points import POINT_COLUMNS, positions, filter_valid_ticks
from fleetlake.operators.proximity import SearchBounds, join_nearby
from fleetlake.operators.ticks import join_ticks, non_key_columns
from fleetlake.streaming.journal import observe_max_timestamp
from fleetlake.streaming.running import with_shifted_event_time, unshift_event_time


def first_deliveries(records: DataFrame) -> DataFrame:
    """Drop exact duplicates and records with a null id or timestamp. Corrections remain separate records."""
    deduplicated_df = with_shifted_event_time(
        records.filter(all_not_null("id", "timestamp"))
    ).dropDuplicates()
    return deduplicated_df.withColumn("timestamp", unshift_event_time())


def join_complete_ticks(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """In update mode, emit a wide row as soon as every feed has a record for a tick. Redeliveries are deduplicated.

    All feeds share one shuffle and one state store, keyed only by tick. The state tracks the micro-batch
    in which each record arrived, so each batch emits only newly completed combinations.
    """
    # Spark keeps this timestamp constant within a micro-batch and reuses it on replay.
    batch_timestamp = F.current_timestamp().alias("batch")

    def tag_with_batch(feed: Feed) -> DataFrame:
        record = F.struct(
            *(
                F.col(name).alias(f"{feed.name}_{name}")
                for name in non_key_columns(feed)
            )
        )
        tagged_record = F.struct(batch_timestamp, record.alias("record"))
        return with_shifted_event_time(filter_valid_ticks(feeds[feed])).select(
            *TICK_KEY, tagged_record.alias(feed.table)
        )

    def is_new_record(feed: Feed) -> Column:
        return F.forall(
            feed.table,
            lambda entry: (entry.batch == F.col("batch"))
            | (entry.record != F.col(feed.name)),
        )

    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(tag_with_batch, feeds),
    )
    ticks_df = union_df.groupBy(*TICK_KEY).agg(
        *(F.collect_set(feed.table).alias(feed.table) for feed in feeds)
    )
    combinations_df = ticks_df.select("*", batch_timestamp)
    for feed in feeds:
        combinations_df = combinations_df.withColumn(
            feed.name, F.explode(F.array_distinct(f"{feed.table}.record"))
        )
    return combinations_df.filter(
        reduce(lambda acc, condition: acc | condition, map(is_new_record, feeds))
    ).select(
        "deviceId",
        unshift_event_time().alias("timestamp"),
        *(f"{feed.name}.*" for feed in feeds),
    )


def enrich_ticks(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Left join the first feed with the others. Unmatched rows are emitted with nulls once the watermark passes.

    Each feed's latest tick timestamp is reported as an observed metric under the feed's name.
    """
    join_inputs = {
        feed: with_shifted_event_time(
            observe_max_timestamp(filter_valid_ticks(df), feed.name)
        )
        for feed, df in feeds.items()
    }
    return join_ticks(join_inputs, "left").withColumn("timestamp", unshift_event_time())


def incident_warnings(
    emergency_df: DataFrame,
    vehicle_df: DataFrame,
    radius_km: float = 2.0,
    within_s: int = 120,
) -> DataFrame:
    """Emit a warning for each vehicle position near an active incident recently reported by another device."""
    # Non-incident records must also advance the watermark, or no state would be evicted until the next incident.
    watermarked_df = observe_max_timestamp(
        with_shifted_event_time(emergency_df), "emergency"
    )
    incidents_df = positions(
        watermarked_df.filter(is_incident() & is_active() & F.isnotnull("incidentId"))
    )
    pairs_df = join_nearby(
        incidents_df.select("incidentId", "type", *POINT_COLUMNS),
        with_shifted_event_time(positions(vehicle_df).select(*POINT_COLUMNS)),
        SearchBounds(radius_km, after_s=within_s, bucket_scale=2),
    )
    return pairs_df.filter(F.col("near_deviceId") != F.col("deviceId")).select(
        "incidentId",
        "type",
        unshift_event_time().alias("reported_at"),
        F.col("near_deviceId").alias("deviceId"),
        unshift_event_time("near_timestamp").alias("seen_at"),
        "distance_km",
    )
