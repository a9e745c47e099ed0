"""Validated, deduplicated and compacted copies of the feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlake.feeds import Feed
from fleetlake.functions.clock import utc_date
from fleetlake.operators.messages import good_records, per_feed, rejected_messages
from fleetlake.operators.records import deduplicate_by_id
from fleetlake.session import run_concurrently
from fleetlake.sources.lake import Lake
from fleetlake.sources.versions import VersionedTable


class RowCountMismatchError(RuntimeError):
    """Raised when input and output row counts differ in a job that must preserve every row."""


def _validate_row_count(job_name: str, input_count: int, output_count: int) -> None:
    if input_count != output_count:
        raise RowCountMismatchError(
            f"{job_name} was given {input_count} rows but stored {output_count}"
        )


def quarantine(topics: Mapping[Feed, DataFrame], lake: Lake) -> DataFrame:
    """Write valid records to ``<feed>_valid`` and invalid messages, unmodified, to ``quarantine``.

    Return the quarantined messages after checking that the valid and rejected counts sum to the input count.
    """

    def write_valid_records(feed: Feed) -> int:
        observation = Observation()
        valid_df = good_records(topics[feed], feed).observe(
            observation, F.count("*").alias("rows")
        )
        lake.table(f"{feed.name}_valid").write(valid_df)
        return observation.get["rows"]

    valid_count = sum(run_concurrently(lake.spark, write_valid_records, topics))
    all_messages_df = per_feed(topics, lambda messages_df, _: messages_df)
    rejected_df = lake.table("quarantine").write(rejected_messages(all_messages_df))
    _validate_row_count(
        "Validation", all_messages_df.count(), valid_count + rejected_df.count()
    )
    return rejected_df


def deduplicate(df: DataFrame, feed: Feed, lake: Lake) -> DataFrame:
    """Write and return ``<feed>_unique``, with one row per id. Rows with a null id go to ``<feed>_without_id``."""
    lake.table(f"{feed.name}_without_id").write(df.filter(F.isnull("id")))
    return lake.table(f"{feed.name}_unique").write(deduplicate_by_id(df))


def compact_by_day(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Compact all records into evenly sized files, partitioned by ``event_date``.

    Rebalancing writes one file for a small partition and splits a large one into files of about
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each.
    """
    rebalanced_df = df.withColumn("event_date", utc_date()).hint(
        "rebalance", "event_date"
    )
    compacted_df = table.write(rebalanced_df, partition_by=["event_date"])
    _validate_row_count("Compaction", df.count(), compacted_df.count())
    return compacted_df
