"""A table with one row per device that a stream can upsert into after every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import create_literal_df
from fleetlake.sources import files
from fleetlake.sources.versions import VersionStore

_FULL_SNAPSHOT_MARKER = "_FULL"


def max_row_per_device(df: DataFrame) -> DataFrame:
    """Return the maximum row for each device, comparing the non-key columns in schema order."""
    max_row = F.max(F.struct(*df.drop("deviceId").columns)).alias("greatest")
    return df.groupBy("deviceId").agg(max_row).select("deviceId", "greatest.*")


class DeviceTable:
    """A merge-on-read table holding the maximum row per device. Upserts are idempotent.

    Most of a fleet is parked at any time, so an upsert writes only its changes, as a delta version.
    Once there are ``max_layers`` versions to merge, the next upsert compacts them into a full snapshot.
    Versions this instance wrote before the previous snapshot are then deleted, as no reader needs them.
    """

    def __init__(self, versions: VersionStore, schema: str, max_layers: int = 20):
        self._spark = versions.spark
        self._versions = versions
        self._schema = schema
        self._max_layers = max_layers
        self._written: list[files.ManagedOutputFolder] = []

    def _layers(self) -> list[str]:
        """Return the committed version paths, from the newest back to the latest full snapshot."""
        layers = []
        for path in self._versions.complete_paths():
            layers.append(path)
            if files.exists(self._spark, f"{path}/{_FULL_SNAPSHOT_MARKER}"):
                break
        return layers

    def _rows_in(self, layers: list[str]) -> DataFrame:
        if not layers:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.load(layers, "parquet", self._schema)

    def read(self) -> DataFrame:
        """Return one row per device, or an empty DataFrame before the first upsert."""
        return max_row_per_device(self._rows_in(self._layers()))

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert rows by device. An incoming row replaces the existing one only if it compares greater."""
        layers = self._layers()
        version = files.ManagedOutputFolder(self._spark, self._versions.next_path())
        if len(layers) < self._max_layers:
            updates_df.write.parquet(version.path)
        else:
            max_row_per_device(
                updates_df.unionByName(self._rows_in(layers))
            ).write.parquet(version.path)
            files.make_marker(self._spark, f"{version.path}/{_FULL_SNAPSHOT_MARKER}")
            while self._written and self._written[0].path not in layers:
                self._written.pop(0).remove()
        self._written.append(version)
