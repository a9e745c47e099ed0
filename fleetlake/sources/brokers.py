"""Message brokers: Kafka in production, or Parquet directories when Kafka is unavailable.

Both return rows with ``MESSAGE_SCHEMA``, so downstream code is independent of the broker implementation.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetlake.feeds import Feed
from fleetlake.sources.files import stream_parquet

MESSAGE_SCHEMA = "key BINARY, value BINARY, topic STRING, partition_id BIGINT, msg_offset BIGINT, broker_time TIMESTAMP"


@dataclass(frozen=True)
class Broker(ABC):
    """Base class for reading and writing the topics at ``address``.

    ``topics`` maps feed names to topic name overrides for both producers and consumers. ``options`` are passed
    to Spark, for example ``maxOffsetsPerTrigger``, ``minPartitions`` or ``kafka.security.protocol``.
    """

    address: str
    topics: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def topic(self, feed: Feed) -> str:
        """Return the feed's topic name."""
        return self.topics.get(feed.name, feed.table)

    @abstractmethod
    def subscribe(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Stream the feed's messages from the earliest offset, unless resuming from a checkpoint."""

    @abstractmethod
    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Batch-read the messages currently in the feed's topic."""

    @abstractmethod
    def send(self, messages_df: DataFrame, feed: Feed) -> None:
        """Publish a batch of ``(key, value)`` rows with at-least-once delivery, raising on failure."""

    @abstractmethod
    def stream_writer(self, messages_df: DataFrame, feed: Feed) -> DataStreamWriter:
        """Return an unstarted writer that publishes a stream of ``(key, value)`` rows."""

    def _addressed(self, messages_df: DataFrame, feed: Feed) -> DataFrame:
        return messages_df.select(
            "key", "value", F.lit(self.topic(feed)).alias("topic")
        )


class KafkaBroker(Broker):
    """A Kafka cluster whose ``address`` lists its bootstrap servers. Requires Spark's Kafka connector."""

    connector = "kafka"

    def connection_options(self) -> dict[str, str]:
        """Return the connector options shared by reads and writes."""
        return {"kafka.bootstrap.servers": self.address, **self.options}

    def source_options(self, feed: Feed) -> dict[str, str]:
        """Return the connector options for reading the feed's topic from the earliest offset."""
        return {
            "subscribe": self.topic(feed),
            "startingOffsets": "earliest",
            **self.connection_options(),
        }

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        """Convert Kafka connector rows to ``MESSAGE_SCHEMA``."""
        return kafka_df.select(
            "key",
            "value",
            "topic",
            F.col("partition").cast("long").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("broker_time"),
        )

    def subscribe(self, spark: SparkSession, feed: Feed) -> DataFrame:
        return self.as_messages(
            spark.readStream.load(format=self.connector, **self.source_options(feed))
        )

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        return self.as_messages(
            spark.read.load(format=self.connector, **self.source_options(feed))
        )

    def send(self, messages_df: DataFrame, feed: Feed) -> None:
        self._addressed(messages_df, feed).write.save(
            format=self.connector, mode="append", **self.connection_options()
        )

    def stream_writer(self, messages_df: DataFrame, feed: Feed) -> DataStreamWriter:
        writer = self._addressed(messages_df, feed).writeStream
        return writer.format(self.connector).options(**self.connection_options())


class FolderBroker(Broker):
    """A broker backed by one Parquet directory per topic. Writes assign no partition, offset or broker time."""

    def path(self, feed: Feed) -> str:
        """Return the path to the feed's messages."""
        return f"{self.address}/{self.topic(feed)}"

    def subscribe(self, spark: SparkSession, feed: Feed) -> DataFrame:
        return stream_parquet(spark, self.path(feed), MESSAGE_SCHEMA, **self.options)

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path(feed))

    def send(self, messages_df: DataFrame, feed: Feed) -> None:
        self._addressed(messages_df, feed).write.parquet(self.path(feed), mode="append")

    def stream_writer(self, messages_df: DataFrame, feed: Feed) -> DataStreamWriter:
        return (
            self._addressed(messages_df, feed)
            .writeStream.format("parquet")
            .option("path", self.path(feed))
        )


class MessageTables(FolderBroker):
    """Dumps of the topics, kept side by side as ``<feed>_messages.parquet``."""

    def path(self, feed: Feed) -> str:
        return f"{self.address}/{self.topics.get(feed.name, feed.name + '_messages')}.parquet"
