"""Read a job's input tables by name from a data directory.

A landed feed is stored as ``<feed>_data.parquet``, or as ``<feed>_data`` as in a lake's ``data`` directory.
Unpublished readings are stored as ``sensor_readings.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import FEEDS, Feed
from fleetlake.sources import files


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path, preferring ``<name>.parquet`` and falling back to ``<name>``."""
    parquet_path = f"{data_dir}/{name}.parquet"
    return parquet_path if files.exists(spark, parquet_path) else f"{data_dir}/{name}"


def landed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the records of a landed feed."""
    return (
        spark.read.schema(feed.schema)
        .parquet(table_path(spark, data_dir, feed.table))
        .select(feed.columns)
    )


def read_landed_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a landed feed as a stream that picks up newly appended records."""
    path = table_path(spark, data_dir, feed.table)
    return files.stream_parquet(spark, path, feed.schema).select(feed.columns)


def read_all_landed(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read all landed feeds, returning one DataFrame per feed."""
    return {feed: landed(spark, data_dir, feed) for feed in FEEDS}


def sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the producer's input: one wide row per tick, before it is split into feeds."""
    return spark.read.parquet(table_path(spark, data_dir, "sensor_readings"))
