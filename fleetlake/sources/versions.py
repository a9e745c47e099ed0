"""Versioned storage that writes a new version instead of overwriting data in place.

Each version is a ``v=<n>`` directory and is committed once it has a ``_SUCCESS`` marker. Readers never
see partial writes, a job can read the table it is replacing, and an interrupted job cannot corrupt data.
Concurrent writers to the same table are not supported.
"""

import json
import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.columns import create_literal_df
from fleetlake.sources import files

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_HINT = "_version_hint"
_MANIFEST = "_partitions.json"


@dataclass(frozen=True)
class VersionStore:
    """Manages the version directories under ``root``."""

    spark: SparkSession
    root: str

    def _newest_started(self) -> int:
        """Return the latest version number, committed or not, or 0. The hint file avoids a directory listing."""
        if hint := files.read_text(self.spark, f"{self.root}/{_HINT}"):
            version = int(hint)
            while files.exists(self.spark, self._path(version + 1)):
                version += 1
            return version
        names = files.subfolders(self.spark, self.root)
        return max(
            (int(name[2:]) for name in names if re.fullmatch(r"v=\d+", name)), default=0
        )

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def complete_paths(self) -> Iterator[str]:
        """Return the paths of the committed versions, newest first."""
        paths = map(self._path, range(self._newest_started(), 0, -1))
        return (path for path in paths if files.exists(self.spark, f"{path}/_SUCCESS"))

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return any(self.complete_paths())

    def current_path(self) -> str:
        """Return the path of the latest committed version."""
        path = next(self.complete_paths(), None)
        if path is None:
            raise FileNotFoundError(f"No complete version of {self.root}")
        return path

    def next_path(self) -> str:
        """Update the version hint and return the path for the next version."""
        if latest_version := self._newest_started():
            files.write_text(self.spark, f"{self.root}/{_HINT}", str(latest_version))
        return self._path(latest_version + 1)

    @contextmanager
    def writing(self) -> Iterator[str]:
        """Yield a new version path for multiple writes, and commit it if the ``with`` block succeeds."""
        path = self.next_path()
        yield path
        files.make_marker(self.spark, f"{path}/_SUCCESS")


class VersionedTable(VersionStore):
    """A Parquet table in which each version is a full snapshot."""

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest committed version. Pass ``schema`` to skip schema inference."""
        return self.spark.read.load(self.current_path(), "parquet", schema)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version and read it back."""
        path = self.next_path()
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)


@dataclass(frozen=True)
class PartitionedTable(VersionStore):
    """A Parquet table in which each version contains only the partitions it replaces.

    A partition is one value of ``column``, such as a date, and is identified by its directory name.
    Backfilling a few days rewrites only those partitions and commits them atomically. Each version's
    manifest records the location of every partition, so readers do not need to scan older versions.
    """

    schema: StructType
    column: str

    def partitions(self) -> dict[str, str]:
        """Map each partition name to its current path."""
        return {
            name: f"{self.root}/{version}/{name}"
            for name, version in self._holders().items()
        }

    def _holders(self) -> dict[str, str]:
        """Map each partition name to the name of the latest committed version that contains it."""
        versions = {}
        for path in self.complete_paths():
            if manifest := files.read_text(self.spark, f"{path}/{_MANIFEST}"):
                return json.loads(manifest) | versions
            # The data is committed but has no manifest (e.g. the job was interrupted), so list the directory.
            versions = (
                dict.fromkeys(
                    files.subfolders(self.spark, path), path.rpartition("/")[2]
                )
                | versions
            )
        return versions

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions present in ``df``."""
        values = df.select(F.col(self.column).cast("string")).distinct().collect()
        return {f"{self.column}={value or _NULL_PARTITION}" for (value,) in values}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given ``partitions``, or all partitions by default."""
        paths = [
            path
            for name, path in self.partitions().items()
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_literal_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.load(
            paths, "parquet", self.schema, basePath=self.root
        ).select(self.schema.names)

    def replace(self, df: DataFrame, partitions: Collection[str] = ()) -> None:
        """Replace the partitions present in ``df``, and truncate any others listed in ``partitions``."""
        path = self.next_path()
        for name in partitions:
            files.make_folder(self.spark, f"{path}/{name}")
        # Rebalance to write one file per small partition and split large partitions across tasks.
        df.hint("rebalance", self.column).write.parquet(
            path, mode="append", partitionBy=self.column
        )
        files.write_text(self.spark, f"{path}/{_MANIFEST}", json.dumps(self._holders()))
