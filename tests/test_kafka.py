"""Test the library's use of Spark's Kafka connector with a fake data source."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from fleetlake.feeds import GPS
from fleetlake.sources.brokers import KafkaBroker, MessageTables
from fleetlake.sources.tables import read_landed_stream
from fleetlake.streaming.ingest import land_feeds
from fleetlake.streaming.publish import start_republishing
from tests.building import create_df, make_tick, write_tables
from tests.comparing import collect_rows


class FakeKafka(KafkaBroker):
    connector = "StandInConnector"


@pytest.fixture(scope="module", autouse=True)
def connector(spark):
    """Register a fake Kafka connector that treats `kafka.bootstrap.servers` as a local path.

    Batch reads return one message containing the connector options. Batch writes go to the file at that path.
    Streams treat the path as a directory, reading and appending to a file named after the topic, one value per line.
    """

    class FileBackedTopic(DataSourceStreamReader, DataSourceStreamWriter):
        def __init__(self, options):
            self.options = options

        def path(self, topic):
            return Path(self.options["kafka.bootstrap.servers"], topic)

        def values(self):
            return self.path(self.options["subscribe"]).read_bytes().splitlines()

        def initialOffset(self):
            return (
                {"next": 0}
                if self.options["startingOffsets"] == "earliest"
                else self.latestOffset()
            )

        def latestOffset(self):
            return {"next": len(self.values())}

        def partitions(self, start, end):
            return [InputPartition(range(start["next"], end["next"]))]

        def read(self, partition):
            for offset in partition.value:
                yield None, self.values()[offset], self.options[
                    "subscribe"
                ], 0, offset, datetime.now(UTC)

        def write(self, rows):
            for row in rows:
                with self.path(row.topic).open("ab") as topic_file:
                    topic_file.write(row.value + b"\n")
            return WriterCommitMessage()

        def commit(self, *args):
            pass

    class StandInConnector(DataSource, DataSourceReader, DataSourceWriter):
        def schema(self):
            return "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"

        def reader(self, schema):
            return self

        def read(self, partition):
            options = json.dumps(dict(self.options)).encode()
            yield b"key", options, self.options["subscribe"], 2, 7, datetime(
                2024, 3, 10, tzinfo=UTC
            )

        def streamReader(self, schema):
            return FileBackedTopic(self.options)

        def streamWriter(self, schema, overwrite):
            return FileBackedTopic(self.options)

        def writer(self, schema, overwrite):
            return self

        def write(self, rows):
            messages = [
                [row.topic, row.key.decode(), row.value.decode()] for row in rows
            ]
            Path(self.options["kafka.bootstrap.servers"]).write_text(
                json.dumps(messages)
            )
            return WriterCommitMessage()

    spark.dataSource.register(StandInConnector)


def test_read_starts_at_earliest_offset_and_matches_message_table_schema(
    spark, empty_dir
):
    messages_df = FakeKafka(
        "broker:9092", {"gps": "receivers"}, {"minPartitions": "5"}
    ).read(spark, GPS)
    ((key, options, *metadata),) = collect_rows(messages_df)
    assert messages_df.dtypes == MessageTables(empty_dir).read(spark, GPS).dtypes
    assert (key, *metadata) == (b"key", "receivers", 2, 7, datetime(2024, 3, 10))
    assert json.loads(options) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "receivers",
        "startingoffsets": "earliest",
        "minpartitions": "5",
    }


def test_send_appends_messages_to_feed_topic(spark, tmp_path):
    FakeKafka(str(tmp_path / "sent")).send(
        create_df(spark, [(b"a", b"{}")], "key BINARY, value BINARY"), GPS
    )
    assert json.loads((tmp_path / "sent").read_text()) == [["gps_data", "a", "{}"]]


def test_producer_and_consumer_streams_resume_from_checkpoints(spark, lake, tmp_path):
    broker = FakeKafka(str(tmp_path), {"gps": "receivers"})
    sent_ids = []
    for batch in ([make_tick("a", 0), make_tick("b", 0)], [make_tick("a", 30)]):
        stream_df = read_landed_stream(
            spark, write_tables(tmp_path / "tables", {GPS: batch}, {}), GPS
        )
        start_republishing(stream_df, GPS, broker, lake).awaitTermination()
        land_feeds(broker, lake, [GPS])
        sent_ids += [(row["id"],) for row in batch]
        assert sorted(collect_rows(lake.scan(GPS).select("id"))) == sorted(sent_ids)
