"""Ingest topics into the lake as typed Parquet.

Each message produces exactly one row, even if it is late, duplicated or malformed. The pipeline is
stateless and has no shuffle, so it scales with the number of topic partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import FEEDS, Feed
from fleetlake.functions.clock import utc_date
from fleetlake.functions.payloads import decode
from fleetlake.sources import files
from fleetlake.sources.brokers import Broker
from fleetlake.sources.lake import Lake
from fleetlake.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start,
    starting_together,
    supervise,
    with_event_time,
)
from fleetlake.streaming.tally import observe_delivery_metrics


def start_feed(
    messages_df: DataFrame,
    feed: Feed,
    lake: Lake,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    zone: str = "UTC",
    by_day: bool = False,
) -> StreamingQuery:
    """Append a stream of messages to ``<root>/data/<feed>``, exactly once across restarts.

    ``zone`` is the time zone for timestamps that do not specify one. ``by_day`` partitions the output
    by ``event_date`` and must not change between restarts.
    """
    _validate_partition_layout(lake, feed, by_day)
    records_df = with_event_time(
        decode(
            observe_delivery_metrics(messages_df.select("value")),
            feed.schema,
            zone=zone,
        )
    )
    if by_day:
        writer = records_df.withColumn(
            "event_date", utc_date()
        ).writeStream.partitionBy("event_date")
    else:
        writer = records_df.writeStream
    writer = writer.format("parquet").option("path", lake.data(feed.table))
    return start(lake.spark, writer, lake.checkpoint(feed.table), trigger)


def _validate_partition_layout(lake: Lake, feed: Feed, by_day: bool) -> None:
    """Reject mixing partitioned and unpartitioned files, since readers would see only the partitioned data."""
    layout_path = f"{lake.checkpoint(feed.table)}/layout"
    requested = "by day" if by_day else "flat"
    layout = files.read_text(lake.spark, layout_path)
    if not layout:
        layout = requested
        if files.exists(lake.spark, lake.data(feed.table)):
            layout = (
                "by day"
                if files.subfolders(lake.spark, lake.data(feed.table))
                else "flat"
            )
        files.write_text(lake.spark, layout_path, layout)
    if layout != requested:
        raise ValueError(
            f"{lake.data(feed.table)} is landed {layout}, so it cannot go on {requested}. Use another lake."
        )


def start_feeds(
    broker: Broker, lake: Lake, feeds: Sequence[Feed] = FEEDS, **settings
) -> dict[str, StreamingQuery]:
    """Start one concurrent streaming query per feed. If any fails to start, stop the others.

    ``settings`` are passed to ``start_feed``. Return the queries keyed by table name.
    """
    with starting_together() as queries:
        for feed in feeds:
            queries[feed.table] = start_feed(
                broker.subscribe(lake.spark, feed), feed, lake, **settings
            )
    return queries


def land_feeds(
    broker: Broker, lake: Lake, feeds: Sequence[Feed] = FEEDS, **settings
) -> None:
    """Ingest the feeds and wait for all queries to terminate. If one fails, stop the others."""
    supervise(start_feeds(broker, lake, feeds, **settings))
