"""Exactly-once append sink for streams that Spark's built-in file sink does not support."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.sources import files
from fleetlake.sources.lake import Lake
from fleetlake.streaming.running import AVAILABLE_NOW_TRIGGER, Trigger, start


class BatchTable:
    """A table at ``<root>/live/<name>`` with one partition per non-empty micro-batch.

    Each batch is written to a hidden staging directory and then renamed, so readers see a plain Parquet
    table containing only complete batches. Like Spark's checkpoints, this relies on atomic renames.
    """

    def __init__(self, lake: Lake, name: str, schema: str):
        self._spark = lake.spark
        self._folder = lake.live(name)
        self._checkpoint = lake.checkpoint(name)
        self._schema = schema
        files.make_folder(self._spark, self._folder)

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch's partition exists."""
        return files.exists(self._spark, self._path(batch_id))

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. It is always fully evaluated, so that Spark commits the streaming state."""
        staging_dir = files.ManagedOutputFolder(
            self._spark, f"{self._folder}/_attempt-{uuid.uuid4().hex}"
        )
        try:
            batch_df.write.parquet(staging_dir.path)
            if (
                not self.has(batch_id)
                and not self._spark.read.schema(self._schema)
                .parquet(staging_dir.path)
                .isEmpty()
            ):
                staging_dir.publish_as(self._path(batch_id))
        finally:
            staging_dir.remove()

    def start(
        self, updates_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start a query that appends the stream's update-mode output to this table."""
        writer = updates_df.writeStream.outputMode("update").foreachBatch(self.append)
        return start(self._spark, writer, self._checkpoint, trigger)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single stored batch if ``batch_id`` is given."""
        path = self._folder if batch_id is None else self._path(batch_id)
        return self._spark.read.schema(self._schema).parquet(path).drop("batch")
