"""Join feeds on the tick key. Records from the same tick share a device and timestamp, but never an ``id``."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY, Feed
from fleetlake.functions.clock import utc_date
from fleetlake.functions.columns import union_all
from fleetlake.operators.joins import co_partition
from fleetlake.operators.points import filter_valid_ticks


def non_key_columns(feed: Feed) -> list[str]:
    """Return the feed's columns that are not part of the tick key."""
    return [name for name in feed.columns if name not in TICK_KEY]


def prefix_feed_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Prefix every non-key column with the feed name."""
    return df.select(
        *TICK_KEY,
        *(F.col(name).alias(f"{feed.name}_{name}") for name in non_key_columns(feed)),
    )


def join_ticks(feeds: Mapping[Feed, DataFrame], how: str = "inner") -> DataFrame:
    """Join tables or watermarked streams on the tick key, with one wide row per combination of records.

    With ``how="left"``, unmatched ticks from the first feed are kept. The join key includes the
    timestamp, which avoids skew from high-volume devices and lets the watermark evict streaming state.
    """
    prefixed_dfs = (
        prefix_feed_columns(filter_valid_ticks(df), feed) for feed, df in feeds.items()
    )
    return reduce(
        lambda left, right: left.join(right, list(TICK_KEY), how), prefixed_dfs
    )


def _co_partition_by_tick(feeds: Mapping[Feed, DataFrame]) -> dict[Feed, DataFrame]:
    return dict(
        zip(
            feeds,
            co_partition([filter_valid_ticks(df) for df in feeds.values()], TICK_KEY),
        )
    )


def complete_ticks(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Inner join the distinct records of each feed, keeping only ticks present in every feed."""
    return join_ticks(
        {feed: df.distinct() for feed, df in _co_partition_by_tick(feeds).items()}
    )


def join_deduplicated_ticks(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Deduplicate and left join the feeds, returning one wide row per tick of the first feed.

    Each feed keeps its first record per tick, ordered by ``id`` and then by its remaining columns.
    """

    def deduplicate(df: DataFrame, feed: Feed) -> DataFrame:
        window = Window.partitionBy(*TICK_KEY).orderBy(
            *map(F.asc_nulls_last, non_key_columns(feed))
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") == 1
        )

    return join_ticks(
        {
            feed: deduplicate(df, feed)
            for feed, df in _co_partition_by_tick(feeds).items()
        },
        "left",
    )


def tick_completeness(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count total ticks, ticks present in every feed and ticks missing from each feed, per device and day."""
    feed_bits = {feed: 1 << index for index, feed in enumerate(feeds)}
    presence_df = union_all(
        filter_valid_ticks(feeds[feed]).select(*TICK_KEY, F.lit(bit).alias("seen"))
        for feed, bit in feed_bits.items()
    )
    feed_mask = F.col("seen")
    return (
        presence_df.groupBy(*TICK_KEY)
        .agg(F.bit_or(feed_mask).alias("seen"))
        .groupBy("deviceId", utc_date().alias("day"))
        .agg(
            F.count("*").alias("ticks"),
            F.count_if(feed_mask == sum(feed_bits.values())).alias("complete_ticks"),
            *(
                F.count_if(feed_mask.bitwiseAND(bit) == 0).alias(f"missing_{feed.name}")
                for feed, bit in feed_bits.items()
            ),
        )
    )
