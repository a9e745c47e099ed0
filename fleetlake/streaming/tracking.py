"""Streaming jobs with per-device state that never expires: last known position and geofence status."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.geo import ARRIVAL_RADIUS_KM, DESTINATION, GeoPoint
from fleetlake.operators.points import POINT_COLUMNS, positions
from fleetlake.operators.trips import detect_geofence_crossings
from fleetlake.sources.lake import Lake
from fleetlake.sources.versions import VersionedTable
from fleetlake.streaming.journal import observe_max_timestamp
from fleetlake.streaming.running import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    with_shifted_event_time,
    start,
    unshift_event_time,
)
from fleetlake.streaming.sinks import BatchTable
from fleetlake.upkeep.devices import DeviceTable, max_row_per_device
from fleetlake.workspace import scratch_folder

POSITION_TABLE_NAME = "latest_position"
POSITION_SCHEMA = "deviceId STRING, timestamp TIMESTAMP, id STRING, lat DOUBLE, lon DOUBLE, speed DOUBLE"
ALERT_TABLE_NAME = "arrival_alerts"
ALERT_SCHEMA = "deviceId STRING, timestamp TIMESTAMP, lat DOUBLE, lon DOUBLE, event STRING, visit BIGINT"


def position_table(lake: Lake) -> DeviceTable:
    """Return the lake's table of last known positions."""
    return DeviceTable(lake.table(POSITION_TABLE_NAME), POSITION_SCHEMA)


def start_position_tracking(
    vehicle: DataFrame, lake: Lake, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Start a query that upserts each device's latest position into ``position_table``.

    There is no watermark: a late row is never dropped, and never replaces a newer one.
    """
    latest_df = max_row_per_device(
        positions(vehicle).select("deviceId", "timestamp", "id", "lat", "lon", "speed")
    )
    table = position_table(lake)
    writer = latest_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(lake.spark, writer, lake.checkpoint(POSITION_TABLE_NAME), trigger)


class GeofenceAlerts:
    """Writes an alert to ``live/arrival_alerts`` when a device enters or exits the geofence around ``place``.

    Points are buffered in streaming state until the watermark passes them, so each micro-batch is complete
    and later than the previous one. It is then processed by the same time-sliced operator used for batch
    tables, resuming from each device's last alert. The last alerts are stored with the checkpoint.
    """

    def __init__(
        self,
        lake: Lake,
        place: GeoPoint = DESTINATION,
        radius_km: float = ARRIVAL_RADIUS_KM,
    ):
        self._spark = lake.spark
        self._place = place
        self._radius_km = radius_km
        self._alerts = BatchTable(lake, ALERT_TABLE_NAME, ALERT_SCHEMA)
        self._checkpoint = lake.checkpoint(ALERT_TABLE_NAME)
        self._last_alerts = DeviceTable(
            VersionedTable(lake.spark, f"{self._checkpoint}/last_alerts"), ALERT_SCHEMA
        )

    def start(
        self, vehicle: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start the query on a vehicle stream. The ``points`` observation reports the latest point timestamp."""
        points_df = with_shifted_event_time(
            observe_max_timestamp(positions(vehicle).select(*POINT_COLUMNS), "points")
        )
        finalized_df = (
            points_df.groupBy(*POINT_COLUMNS)
            .count()
            .withColumn("timestamp", unshift_event_time())
        )
        return start(
            self._spark,
            finalized_df.writeStream.foreachBatch(self.announce),
            self._checkpoint,
            trigger,
        )

    def announce(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the alerts for a micro-batch exactly once, even if the batch is replayed.

        The last-alert state is updated only after the batch is committed, so a replay either finds
        the batch complete or recomputes it from the same state.
        """
        with scratch_folder(self._spark) as scratch_path:
            # Spark commits streaming state as the batch is evaluated, so materialize it once and in full.
            batch_df.select(*POINT_COLUMNS).write.parquet(scratch_path)
            points_df = self._spark.read.parquet(scratch_path)
            if not self._alerts.has(batch_id) and not points_df.isEmpty():
                crossings_df = detect_geofence_crossings(
                    points_df, self._last_alerts.read(), self._place, self._radius_km
                )
                self._alerts.append(crossings_df, batch_id)
        if self._alerts.has(batch_id):
            self._last_alerts.upsert(self._alerts.read(batch_id))

    def read(self) -> DataFrame:
        """Read all alerts written so far."""
        return self._alerts.read()
