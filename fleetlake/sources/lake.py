"""Directory layout of a data lake, under a single root on any file system or object store.

::

    data/<feed>/           landed feeds, appended by the ingestion job
    checkpoints/<name>/    progress and state of each streaming query
    catalog/<database>/    stored table definitions
    live/<name>/           results appended by streaming jobs
    tables/<name>/v=<n>/   derived tables, one directory per version
    models/<name>/v=<n>/   fitted models
    output/<name>/v=<n>/   exports for reporting tools
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.feeds import Feed
from fleetlake.sources import files
from fleetlake.sources.versions import PartitionedTable, VersionedTable, VersionStore
from fleetlake.workspace import new_checkpoint_path


@dataclass(frozen=True)
class Lake:
    """Resolves paths under ``root`` and reads landed feeds."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at ``root``, defaulting to a new, empty lake in the cluster's shared directory."""
        return cls(
            spark, files.qualify_path(spark, root or new_checkpoint_path(spark, "lake"))
        )

    def _folder(self, subdir: str, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name):
            raise ValueError(f"{name!r} is not a plain folder name")
        return f"{self.root}/{subdir}/{name}"

    @property
    def data_root(self) -> str:
        """The root directory of the landed feeds."""
        return f"{self.root}/data"

    @property
    def catalog_root(self) -> str:
        """The root directory of the stored catalog."""
        return f"{self.root}/catalog"

    def data(self, name: str) -> str:
        """Return the data directory of a landed feed."""
        return self._folder("data", name)

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint directory of a streaming query."""
        return self._folder("checkpoints", name)

    def live(self, name: str) -> str:
        """Return the output directory that a streaming job appends to."""
        return self._folder("live", name)

    def table(self, name: str) -> VersionedTable:
        """Return a derived table that is fully replaced on each write."""
        return VersionedTable(self.spark, self._folder("tables", name))

    def partitioned_table(
        self, name: str, schema: StructType, partition_column: str
    ) -> PartitionedTable:
        """Return a derived table that is partitioned by ``partition_column`` and replaced per partition."""
        return PartitionedTable(
            self.spark, self._folder("tables", name), schema, partition_column
        )

    def model(self, name: str) -> VersionStore:
        """Return the version store for a model."""
        return VersionStore(self.spark, self._folder("models", name))

    def output(self, name: str) -> VersionStore:
        """Return the version store for an export."""
        return VersionStore(self.spark, self._folder("output", name))

    def scan(self, feed: Feed) -> DataFrame:
        """Read the committed rows of a landed feed. Safe to call while ingestion is running.

        When given the directory itself, Spark lists files from the sink's commit log and ignores
        orphan files from failed writes. A glob such as ``*.parquet`` would include them.
        """
        return self.spark.read.schema(feed.schema).parquet(self.data(feed.table))

    def follow(self, feed: Feed) -> DataFrame:
        """Read the committed rows of a landed feed as a stream."""
        return files.stream_parquet(
            self.spark, self.data(feed.table), feed.schema
        ).select(feed.columns)
