"""Start and monitor checkpointed streaming queries."""

import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlake.functions.clock import DAY_S, add_seconds
from fleetlake.session import is_single_process, temporary_settings
from fleetlake.sources.lake import Lake

# Watermark delay: how long to wait, in event time, for out-of-order records.
LATENESS_S = 120

# Keyword arguments for ``DataStreamWriter.trigger``, such as ``{"processingTime": "10 seconds"}``.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Keep state on disk instead of on the heap so that a large backlog cannot exhaust memory. RocksDB
# also lets a join use one state store instance per partition instead of four.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
# For ``file:`` paths, Hadoop already writes checksums, and its default rename implementation spawns subprocesses.
_MOUNTED_DISK_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# 2,000 years is a whole number of Gregorian calendar cycles, so the shift preserves dates and weekdays.
_EVENT_TIME_SHIFT_S = 730_485 * DAY_S

_POLL_S, _REPORT_S = 0.05, 10
# Queries read their configuration from the shared session, so they must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


class StreamFailure(RuntimeError):
    """Raised when a supervised streaming query fails. ``stream`` is the query name."""

    def __init__(self, query_name: str, cause: Exception):
        super().__init__(f"Stream {query_name} failed: {cause}")
        self.stream = query_name


def with_event_time(df: DataFrame, lateness_s: float = LATENESS_S) -> DataFrame:
    """Set a watermark on ``timestamp``. Only downstream stateful operators drop late rows."""
    return df.withWatermark("timestamp", f"{lateness_s} seconds")


def with_shifted_event_time(df: DataFrame) -> DataFrame:
    """Shift ``timestamp`` forward and set a watermark on it. Use ``unshift_event_time`` to undo the shift.

    Spark's initial watermark is the Unix epoch, so records from a clock reset to zero would otherwise always be late.
    """
    return with_event_time(
        df.withColumn("timestamp", add_seconds("timestamp", _EVENT_TIME_SHIFT_S))
    )


def unshift_event_time(shifted_time: Column | str = "timestamp") -> Column:
    """Restore the original value of a timestamp shifted by ``with_shifted_event_time``."""
    return add_seconds(shifted_time, -_EVENT_TIME_SHIFT_S)


def stream_defaults(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    """Return the default streaming settings that are not already set on the session."""
    # Merge session windows within each partition before the shuffle to avoid skew from high-volume devices.
    defaults = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        defaults |= _ROCKSDB_STATE_SETTINGS
    if checkpoint_path.startswith("file:"):
        defaults |= _MOUNTED_DISK_CHECKPOINT_SETTINGS
    if is_single_process(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint_path`` if a checkpoint exists."""
    with _QUERY_START_LOCK, temporary_settings(
        spark, stream_defaults(spark, checkpoint_path)
    ):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def start_appending(
    df: DataFrame, lake: Lake, name: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Append a stream's results to ``<root>/live/<name>``, exactly once across restarts."""
    writer = df.writeStream.format("parquet").option("path", lake.live(name))
    return start(lake.spark, writer, lake.checkpoint(name), trigger)


@contextmanager
def starting_together() -> Iterator[dict[str, StreamingQuery]]:
    """Yield a dict for registering started queries, and stop them all if the ``with`` block raises."""
    queries = {}
    try:
        yield queries
    except BaseException:
        stop_all(queries)
        raise


def stop_all(queries: Mapping[str, StreamingQuery]) -> None:
    """Stop the queries. An interrupted micro-batch is reprocessed on restart."""
    for query in queries.values():
        query.stop()


def supervise(
    queries: Mapping[str, StreamingQuery],
    report_progress: Callable[[], None] = lambda: None,
) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise ``StreamFailure``.

    ``report_progress`` is called periodically, and once more after all queries have terminated.
    """
    active_queries = dict(queries)
    last_report_time = time.monotonic()
    try:
        while active_queries:
            if time.monotonic() - last_report_time > _REPORT_S:
                report_progress()
                last_report_time = time.monotonic()
            for name, query in list(active_queries.items()):
                try:
                    if query.awaitTermination(_POLL_S):
                        del active_queries[name]
                except StreamingQueryException as cause:
                    raise StreamFailure(name, cause) from cause
    finally:
        stop_all(active_queries)
        report_progress()
