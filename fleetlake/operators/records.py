"""Data quality for landed records: deduplication, reconciliation and column profiling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from fleetlake.feeds import TEXT, TIME, Feed
from fleetlake.functions.columns import create_literal_df, nulls_last_key, union_all
from fleetlake.functions.payloads import decode
from fleetlake.operators.joins import co_partition

_ARRIVAL_ORDER = ("broker_time", "partition_id", "msg_offset")
_DIGEST_CHARS = 64


def summarize_landed_feeds(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each feed's total and unparseable row counts, distinct id and device counts, and time range."""
    return union_all(
        records.agg(
            F.lit(feed.table).alias("feed"),
            F.count("*").alias("rows_landed"),
            F.count_if(F.least(*map(F.isnull, feed.columns))).alias("blank_rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("deviceId").alias("devices"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
        for feed, records in feeds.items()
    )


def reconcile(
    topics: Mapping[Feed, DataFrame], landed: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Count each feed's topic ``messages`` and distinct ``records`` by their ``state`` in the lake.

    A record is ``landed`` if the lake has an identical row, ``different`` if the lake has its id but only
    with other values, and otherwise ``missing``. Messages marked ``without_id`` cannot be matched.
    """

    def hash_records(feed: Feed, df: DataFrame, is_message: bool) -> DataFrame:
        # Compare row hashes to avoid shuffling images and text. The hash only needs to distinguish
        # versions of the same id.
        digest = F.xxhash64(nulls_last_key(*feed.columns)).alias("digest")
        return df.select(
            F.lit(feed.table).alias("feed"),
            "id",
            digest,
            F.lit(is_message).alias("sent"),
        )

    def count_for_state(state: Column, condition: Column) -> Column:
        messages = F.when(condition & (F.col("messages") > 0), F.col("messages"))
        return F.struct(
            state.alias("state"),
            F.sum(messages).alias("messages"),
            F.count(messages).alias("records"),
        )

    source_df = union_all(
        hash_records(feed, decode(messages, feed.schema), True)
        for feed, messages in topics.items()
    )
    landed_df = union_all(
        hash_records(feed, landed[feed].filter(F.isnotnull("id")), False)
        for feed in topics
    )
    is_stored = F.col("is_stored")
    unmatched_state = (
        F.when(F.isnull("id"), "without_id")
        .when(F.bool_or(is_stored), "different")
        .otherwise("missing")
    )
    return (
        source_df.unionByName(landed_df)
        .groupBy("feed", "id", "digest")
        .agg(
            F.count_if("sent").alias("messages"),
            F.bool_or(~F.col("sent")).alias("is_stored"),
        )
        .groupBy("feed", "id")
        .agg(
            F.array(
                count_for_state(F.lit("landed"), is_stored),
                count_for_state(unmatched_state, ~is_stored),
            ).alias("tallies")
        )
        .select("feed", F.inline("tallies"))
        .filter(F.col("records") > 0)
        .groupBy("feed", "state")
        .agg(F.sum("messages").alias("messages"), F.sum("records").alias("records"))
    )


def deduplicate_by_id(records: DataFrame) -> DataFrame:
    """Keep the first row per id, ordered by timestamp and then by the remaining columns, nulls last.

    Adds ``copies``, the id's row count, and ``versions``, its distinct row count. Rows with a
    null id are dropped.
    """
    order_by = [
        "timestamp",
        *(name for name in records.columns if name not in ("id", "timestamp")),
    ]
    (partitioned,) = co_partition([records.filter(F.isnotnull("id"))], ["id"])
    versions = partitioned.groupBy(records.columns).agg(F.count("*").alias("copies"))
    deduplicated = versions.groupBy("id").agg(
        F.min(nulls_last_key(*order_by)).alias("least"),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    return deduplicated.select("id", "least.*", "copies", "versions").select(
        *records.columns, "copies", "versions"
    )


def get_latest_records(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record for each id, by broker arrival order."""
    records = decode(messages, feed.schema, keep=_ARRIVAL_ORDER).filter(
        F.isnotnull("id")
    )
    values = F.struct(*(name for name in feed.columns if name != "id"))
    latest = records.groupBy("id").agg(
        F.max_by(values, F.struct(*_ARRIVAL_ORDER)).alias("latest")
    )
    return latest.select("id", "latest.*").select(feed.columns)


def _typed_value(field: StructField) -> Column:
    """Build a struct of a column's name and value. Long strings, such as images, are replaced by their SHA-256."""
    value, null = F.col(field.name), F.lit(None)
    text = (value if field.dataType == TEXT else null).cast(TEXT)
    return F.struct(
        F.lit(field.name).alias("column_name"),
        (value if isinstance(field.dataType, NumericType) else null)
        .cast("double")
        .alias("number"),
        (value if field.dataType == TIME else null).cast(TIME).alias("time"),
        F.when(F.octet_length(text) >= _DIGEST_CHARS, F.sha2(text, 256))
        .otherwise(text)
        .alias("text"),
        F.length(text).cast("long").alias("length"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts and min/max statistics for numeric, timestamp and string columns, in one scan per table."""
    unpivoted = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*map(_typed_value, df.schema))),
        )
        for name, df in tables.items()
    ).withColumn("copies", F.lit(1))
    # Add a zero-count null row per column so that empty tables still appear in the profile.
    placeholders = create_literal_df(
        unpivoted.sparkSession,
        [(name, column, 0) for name, df in tables.items() for column in df.columns],
        "table_name STRING, column_name STRING, copies INT",
    )
    group_keys = ["table_name", "column_name"]
    is_null = F.isnull("number") & F.isnull("time") & F.isnull("text")
    return (
        unpivoted.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(*group_keys, "number", "time", "text", "length")
        .agg(F.sum("copies").alias("copies"))
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.when(is_null, F.col("copies"))).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            F.max("length").alias("max_length"),
        )
    )
