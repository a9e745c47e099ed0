"""Runtime configuration for jobs. The input data directory is passed separately."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import FEEDS, Feed
from fleetlake.sources.brokers import Broker, MessageTables
from fleetlake.sources.lake import Lake
from fleetlake.streaming.running import AVAILABLE_NOW_TRIGGER, Trigger


@dataclass(frozen=True)
class Setup:
    """Message source, output location and streaming settings for a job.

    Attributes:
        lake_root: Root path for results and checkpoints. If unset, each run gets a new lake in the
            cluster's shared directory.
        broker: Broker hosting the topics. Defaults to the message tables in the input directory.
        trigger: Micro-batch trigger. By default, streams process all available data and stop.
        max_clock_lead_s: If set, stateful streams quarantine messages in ``live/<name>_set_aside`` when
            their event time exceeds their broker time by more than this many seconds. One such
            message would otherwise advance the watermark and make all others late.
    """

    lake_root: str | None = None
    broker: Broker | None = None
    trigger: Trigger = field(default_factory=lambda: AVAILABLE_NOW_TRIGGER)
    max_clock_lead_s: float | None = None

    def lake(self, spark: SparkSession) -> Lake:
        """Return the configured lake, or a new one on every call if ``lake_root`` is unset."""
        return Lake.at(spark, self.lake_root)

    def topics(self, data_dir: str) -> Broker:
        """Return the configured broker, falling back to the message tables in ``data_dir``."""
        return self.broker or MessageTables(data_dir)

    def all_messages(self, spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
        """Batch-read the messages currently in each feed's topic."""
        return {feed: self.topics(data_dir).read(spark, feed) for feed in FEEDS}


# Default configuration: requires only the input tables and reuses no state from previous runs.
STANDALONE_CONFIG = Setup()
