"""Delivery metrics for ingest queries, collected from progress events instead of by scanning the lake."""

import logging
import threading
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from fleetlake.functions.columns import create_literal_df

log = logging.getLogger(__name__)

TALLY_SCHEMA = "feed STRING, rows_delivered BIGINT, bytes_delivered BIGINT, batches BIGINT, failed BOOLEAN, error STRING"
_OBSERVATION_NAME = "delivery"
_LAST_REPORT_TIMEOUT_S = 120


def observe_delivery_metrics(messages_df: DataFrame) -> DataFrame:
    """Attach an observation that reports the message and byte counts of each micro-batch."""
    total_bytes = F.coalesce(F.sum(F.octet_length("value")), F.lit(0))
    return messages_df.observe(
        _OBSERVATION_NAME, F.count("*").alias("rows"), total_bytes.alias("bytes")
    )


@dataclass
class _DeliveryStats:
    rows: int = 0
    bytes: int = 0
    batches: int = 0
    error: str | None = None
    ended: bool = False


class DeliveryTally(StreamingQueryListener):
    """Listener that sums the committed-batch metrics of observed queries running inside its ``with`` block."""

    def __init__(self, spark: SparkSession):
        self._session = spark
        self._accounts: dict[str, _DeliveryStats] = defaultdict(_DeliveryStats)
        self._changed = threading.Condition()

    def __enter__(self) -> "DeliveryTally":
        self._session.streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        self._session.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        log.info("Stream %s started", event.id)

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics.get(_OBSERVATION_NAME)
        if metrics is None or not metrics["rows"]:
            return
        log.info(
            "Delivered %d messages to %s",
            metrics["rows"],
            event.progress.sink.description,
        )
        with self._changed:
            stats = self._accounts[str(event.progress.runId)]
            stats.rows += metrics["rows"]
            stats.bytes += metrics["bytes"]
            stats.batches += 1

    def onQueryTerminated(self, event) -> None:
        with self._changed:
            stats = self._accounts[str(event.runId)]
            stats.error, stats.ended = event.exception, True
            self._changed.notify_all()

    def report(self, queries: Mapping[str, StreamingQuery]) -> DataFrame:
        """Return one row of running totals per query. Totals are final once the query has terminated."""
        rows = [(feed, *self._totals(query)) for feed, query in queries.items()]
        return create_literal_df(self._session, rows, TALLY_SCHEMA)

    def _totals(self, query: StreamingQuery) -> tuple:
        with self._changed:
            stats = self._accounts[query.runId]
            # Listener events are delivered asynchronously, and the termination event arrives last.
            if not self._changed.wait_for(
                lambda: stats.ended or query.isActive, _LAST_REPORT_TIMEOUT_S
            ):
                raise TimeoutError(
                    f"The last report of stream {query.id} did not arrive"
                )
            return (
                stats.rows,
                stats.bytes,
                stats.batches,
                stats.error is not None,
                stats.error,
            )
