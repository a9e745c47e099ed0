"""Streaming jobs. Each checkpoints to the lake and resumes from its checkpoint when rerun on the same lake.

By default a job processes the backlog, stops and returns its stored output. With another trigger in its
``Setup`` it keeps running. Dropped late rows are logged and counted in its ``ProgressJournal``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import EMERGENCY, FEEDS, GPS, VEHICLE, WEATHER, Feed
from fleetlake.functions.clock import MINUTE_S, seconds_between, add_seconds
from fleetlake.functions.columns import union_all
from fleetlake.functions.payloads import decode
from fleetlake.plans.setups import STANDALONE_CONFIG, Setup
from fleetlake.sources import tables
from fleetlake.streaming import joins, sessions, tracking, windows
from fleetlake.streaming.journal import ProgressJournal
from fleetlake.streaming.running import (
    LATENESS_S,
    start_appending,
    starting_together,
    supervise,
)
from fleetlake.streaming.sinks import BatchTable


class _StreamingJobRun:
    """A single run of a streaming job whose checkpoint and output are stored under ``name``."""

    def __init__(self, spark: SparkSession, data_dir: str, setup: Setup, name: str):
        self.lake = setup.lake(spark)
        self.name = name
        self._setup = setup
        self._broker = setup.topics(data_dir)
        self._journal = ProgressJournal(self.lake, name)
        self._set_aside: list[DataFrame] = []

    def records(self, feed: Feed) -> DataFrame:
        """Stream a feed's decoded records, quarantining messages that exceed ``max_clock_lead_s`` if it is set."""
        messages = self._broker.subscribe(self.lake.spark, feed)
        records = decode(messages, feed.schema, keep=messages.columns)
        if self._setup.max_clock_lead_s is not None:
            is_future_dated = (
                seconds_between("broker_time", "timestamp")
                > self._setup.max_clock_lead_s
            ).eqNullSafe(True)
            self._set_aside.append(
                records.filter(is_future_dated).select(messages.columns)
            )
            records = records.filter(~is_future_dated)
        return records.select(feed.columns)

    def finish(self, query: StreamingQuery) -> None:
        """Start the quarantine query if needed, then supervise it and the main query until they terminate."""
        with starting_together() as queries:
            queries[self.name] = query
            if self._set_aside:
                quarantine_name = f"{self.name}_set_aside"
                queries[quarantine_name] = start_appending(
                    union_all(self._set_aside),
                    self.lake,
                    quarantine_name,
                    self._setup.trigger,
                )
        supervise(queries, lambda: self._journal.catch_up(query))

    def appended(self, stream_df: DataFrame) -> DataFrame:
        """Write a stream in append mode until it terminates, and return all output from this and earlier runs."""
        self.finish(
            start_appending(stream_df, self.lake, self.name, self._setup.trigger)
        )
        return self.lake.spark.read.schema(stream_df.schema.toDDL()).parquet(
            self.lake.live(self.name)
        )

    def settled_until(self, label: str) -> Column:
        """Return the event-time cutoff for final results, with a one-minute margin; null if there are no records."""
        return add_seconds(self._journal.newest(label), -LATENESS_S - MINUTE_S)


def record_dedup_stream(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Deduplicate redelivered GPS messages in the stream so that each record is written once."""
    run = _StreamingJobRun(spark, data_dir, setup, "gps_unique")
    return run.appended(joins.first_deliveries(run.records(GPS)))


def tick_join_stream(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Join the five topics into wide tick rows as their records arrive."""
    run = _StreamingJobRun(spark, data_dir, setup, "wide_ticks")
    joined_df = joins.join_complete_ticks({feed: run.records(feed) for feed in FEEDS})
    table = BatchTable(run.lake, run.name, joined_df.schema.toDDL())
    run.finish(table.start(joined_df, setup.trigger))
    return table.read()


def tick_join_stream_left(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Left join the vehicle stream to the weather stream, keeping unmatched vehicle records.

    Returns rows up to three minutes before the latest event time of the lagging feed.
    """
    run = _StreamingJobRun(spark, data_dir, setup, "vehicle_weather")
    feeds = (VEHICLE, WEATHER)
    output_df = run.appended(
        joins.enrich_ticks({feed: run.records(feed) for feed in feeds})
    )
    for feed in feeds:
        output_df = output_df.filter(F.col("timestamp") <= run.settled_until(feed.name))
    return output_df


def latest_position(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Maintain a table with the last known position of every vehicle."""
    run = _StreamingJobRun(spark, data_dir, setup, tracking.POSITION_TABLE_NAME)
    run.finish(
        tracking.start_position_tracking(run.records(VEHICLE), run.lake, setup.trigger)
    )
    return tracking.position_table(run.lake).read()


def weather_windows(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Aggregate weather readings by condition in five-minute tumbling windows, emitted as they close."""
    run = _StreamingJobRun(spark, data_dir, setup, "weather_windows")
    return run.appended(windows.weather_windows(run.records(WEATHER)))


def incident_monitor(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Count active and resolved incident reports by type in five-minute tumbling windows, emitted as they close."""
    run = _StreamingJobRun(spark, data_dir, setup, "incident_counts")
    return run.appended(windows.incident_counts(run.records(EMERGENCY)))


def traffic_density_stream(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Compute traffic density and approximate distinct vehicles in 15-minute windows sliding every five minutes."""
    run = _StreamingJobRun(spark, data_dir, setup, "traffic_density")
    return run.appended(windows.sliding_density(run.records(VEHICLE)))


def congestion_alerts_stream(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Flag grid cells where live traffic is much slower than the historical baseline."""
    run = _StreamingJobRun(spark, data_dir, setup, "congestion_alerts")
    # Write the baseline once to avoid rescanning the history in every micro-batch.
    baseline_speeds = run.lake.table("usual_speeds").write(
        windows.usual_speeds(tables.landed(spark, data_dir, VEHICLE))
    )
    return run.appended(
        windows.congestion_alerts(run.records(VEHICLE), baseline_speeds)
    )


def incident_warnings_stream(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Warn vehicles that come within 2 km of an incident that another vehicle has just reported."""
    run = _StreamingJobRun(spark, data_dir, setup, "incident_warnings")
    return run.appended(
        joins.incident_warnings(run.records(EMERGENCY), run.records(VEHICLE))
    )


def silent_device_alerts(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Raise an alert when a moving vehicle stops reporting, e.g. after a crash, theft or device fault."""
    run = _StreamingJobRun(spark, data_dir, setup, "silent_devices")
    return run.appended(sessions.silent_device_alerts(run.records(VEHICLE)))


def trip_sessions_stream(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Stream the landed vehicle feed and emit each trip with its distance when its session closes."""
    trips = sessions.finished_trips(tables.read_landed_stream(spark, data_dir, VEHICLE))
    return _StreamingJobRun(spark, data_dir, setup, "trips").appended(trips)


def arrival_alerts_stream(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Stream the landed vehicle feed and emit an alert when a vehicle enters or leaves the destination geofence.

    Returns the alerts that are more than three minutes older than the latest point.
    """
    run = _StreamingJobRun(spark, data_dir, setup, tracking.ALERT_TABLE_NAME)
    alerts = tracking.GeofenceAlerts(run.lake)
    run.finish(
        alerts.start(tables.read_landed_stream(spark, data_dir, VEHICLE), setup.trigger)
    )
    return alerts.read().filter(F.col("timestamp") < run.settled_until("points"))
