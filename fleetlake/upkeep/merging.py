"""Idempotent merges of a topic into a copy of its feed, without introducing duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from fleetlake.feeds import TEXT, Feed, build_schema
from fleetlake.functions.clock import utc_date
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.records import get_latest_records
from fleetlake.sources.lake import Lake
from fleetlake.workspace import materialize, materialize_and_count

_DATE_COLUMN = "event_date"


def _add_storage_columns(df: DataFrame, origin: str) -> DataFrame:
    return df.withColumns({"origin": F.lit(origin), _DATE_COLUMN: utc_date()})


class MergedFeed:
    """The ``<feed>_merged`` table. The ``origin`` column records each row's source: ``lake`` or ``topic``."""

    def __init__(self, lake: Lake, feed: Feed):
        self.feed = feed
        schema = StructType(
            [*feed.schema, *build_schema(origin=TEXT, event_date=DateType())]
        )
        self.table = lake.partitioned_table(f"{feed.name}_merged", schema, _DATE_COLUMN)

    def start_from(self, landed_df: DataFrame) -> None:
        """Initialize the table from landed records if it does not exist."""
        if not self.table.exists():
            self.table.replace(_add_storage_columns(landed_df, "lake"))

    def merge(self, messages_df: DataFrame) -> None:
        """Upsert the latest message for each record id.

        Only date partitions that gain or lose a row are rewritten; the others are scanned for ids only.
        Merging the same messages again is a no-op, and an interrupted merge leaves all rows unchanged.
        """
        incoming_df = materialize(
            _add_storage_columns(get_latest_records(messages_df, self.feed), "topic")
        )
        # Rows merged from the topic are unique by id, so identical incoming rows can be skipped.
        already_merged_df = self.table.read(
            self.table.partitions_of(incoming_df)
        ).filter(F.col("origin") == "topic")
        changes_df, change_count = materialize_and_count(
            incoming_df.subtract(already_merged_df)
        )
        if not change_count:
            return
        changed_ids_df = changes_df.select("id", F.lit(True).alias("changed"))
        is_outdated = F.isnotnull("changed")

        def flag_changed_rows(existing_df: DataFrame) -> DataFrame:
            return lookup_join(existing_df, changed_ids_df, ["id"], change_count)

        outdated_df = flag_changed_rows(
            self.table.read().select("id", _DATE_COLUMN)
        ).filter(is_outdated)
        affected_days = self.table.partitions_of(
            outdated_df.select(_DATE_COLUMN).union(changes_df.select(_DATE_COLUMN))
        )
        unchanged_df = (
            flag_changed_rows(self.table.read(affected_days))
            .filter(~is_outdated)
            .drop("changed")
        )
        self.table.replace(changes_df.unionByName(unchanged_df), affected_days)

    def read(self) -> DataFrame:
        """Read the merged table, returning the feed's columns plus ``origin``."""
        return self.table.read().drop(_DATE_COLUMN)
