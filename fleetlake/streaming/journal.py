"""Progress metrics of a stateful streaming query, accumulated across runs and persisted with its checkpoint."""

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.sources import files
from fleetlake.sources.lake import Lake

log = logging.getLogger(__name__)


def observe_max_timestamp(df: DataFrame, observation_name: str) -> DataFrame:
    """Report each micro-batch's maximum ``timestamp`` as an observed metric. This blocks predicate pushdown."""
    return df.observe(
        observation_name, F.max(F.unix_micros("timestamp")).alias("newest")
    )


class ProgressJournal:
    """Tracks the dropped row count (``late_rows``) and maximum observed timestamps of the query ``name``.

    Late records that a task partially aggregated before they were dropped count as one row.
    """

    def __init__(self, lake: Lake, name: str):
        self._spark = lake.spark
        self._name = name
        self._path = f"{lake.checkpoint(name)}/journal.json"
        state = json.loads(files.read_text(self._spark, self._path) or "{}")
        self.late_rows: int = state.get("late_rows", 0)
        self._last_batch: int = state.get("last_batch", -1)
        self._newest: dict[str, int] = state.get("newest", {})

    def newest(self, observation_name: str) -> Column:
        """Return the maximum timestamp reported by ``observe_max_timestamp`` for ``observation_name``, or null."""
        return F.timestamp_micros(
            F.lit(self._newest.get(observation_name)).cast("long")
        )

    def catch_up(self, query: StreamingQuery) -> None:
        """Record and persist metrics from the micro-batches committed since the last call."""
        batches = [
            batch
            for batch in query.recentProgress
            if batch.numInputRows and batch.batchId > self._last_batch
        ]
        for batch in batches:
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark for operator in batch.stateOperators
            ):
                log.warning(
                    "Stream %s dropped %d late rows in batch %d",
                    self._name,
                    dropped_count,
                    batch.batchId,
                )
            self.late_rows, self._last_batch = (
                self.late_rows + dropped_count,
                batch.batchId,
            )
            for observation_name, metrics in batch.observedMetrics.items():
                if (max_micros := metrics.asDict().get("newest")) is not None:
                    self._newest[observation_name] = max(
                        max_micros, self._newest.get(observation_name, max_micros)
                    )
        if batches:
            state = {
                "last_batch": self._last_batch,
                "late_rows": self.late_rows,
                "newest": self._newest,
            }
            files.write_text(self._spark, self._path, json.dumps(state))
