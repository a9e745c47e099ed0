"""Session settings that control partitioning and parallelism. They never affect results."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Setting(NamedTuple):
    """An integer setting, configurable with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Duration of the per-device time slice that a single task sorts.
SLICE_SECONDS = Setting("spark.fleetlake.sliceSeconds", 900)

# A key or bucket with more rows than this is treated as skewed, and is split or pre-aggregated.
BLOCK_ROWS = Setting("spark.fleetlake.blockRows", 2_000)

# Lookup tables with up to this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROWS = Setting("spark.fleetlake.broadcastRows", 500_000)

# Number of salt buckets per key when key counts are not known up front, as in a stream.
SALT_BUCKETS = Setting("spark.fleetlake.salts", 8)

# Number of edges a task processes at a time when computing connected components.
EDGES_PER_CHUNK = Setting("spark.fleetlake.pieceEdges", 200_000)
