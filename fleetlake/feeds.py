"""Schemas and domain constants for the five telemetry feeds.

A tracker (device) reports every 30 to 60 seconds. Each report, or *tick*, produces one record per feed.
The five records share ``deviceId`` and ``timestamp``, and each has its own ``id``.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
NUMBER = DoubleType()
WHOLE = IntegerType()

# Composite key that identifies a tick across all feeds.
TICK_KEY = ("deviceId", "timestamp")

# Values that trackers send in ``type``, ``weatherCondition`` and ``direction``.
INCIDENT_TYPES = ("Accident", "Fire", "Medical", "Police")
WEATHER_CONDITIONS = ("Sunny", "Cloudy", "Rain", "Snow")
COMPASS_POINTS = (
    "North",
    "North-East",
    "East",
    "South-East",
    "South",
    "South-West",
    "West",
    "North-West",
)

# Schema drift in messages from legacy firmware, which also sends ``cameraId`` as a string.
MISSPELLED_FIELDS = {"temperature": "temperation"}
UNSENT_FIELDS = ("humidity",)

# Valid sensor ranges. Values outside these ranges are error codes.
MAX_SPEED_KMH = 250
SENSOR_RANGES = {
    "speed": (0, MAX_SPEED_KMH),
    "temperature": (-50, 60),
    "precipitation": (0, 25),
    "windSpeed": (0, 100),
    "humidity": (0, 100),
    "airQualityIndex": (0, 500),
}

# Session gap: a trip ends when a device is inactive for longer than this.
TRIP_GAP_S = 180


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TICK_SCHEMA = build_schema(deviceId=TEXT, timestamp=TIME)


@dataclass(frozen=True)
class Feed:
    """A telemetry record type and the fixed schema used to decode its messages."""

    name: str
    schema: StructType

    @property
    def table(self) -> str:
        """Name of the lake table, which is also the default topic name."""
        return f"{self.name}_data"

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def widened(self, extra_fields: StructType) -> "Feed":
        """Return a copy with ``extra_fields`` appended to the schema. Ingestion resumes from the same checkpoint."""
        if conflicts := {name.lower() for name in self.columns} & {
            name.lower() for name in extra_fields.names
        }:
            raise ValueError(
                f"The {self.name} feed already has {', '.join(sorted(conflicts))}"
            )
        return Feed(self.name, StructType([*self.schema, *extra_fields.toNullable()]))


VEHICLE = Feed(
    "vehicle",
    build_schema(
        id=TEXT,
        deviceId=TEXT,
        timestamp=TIME,
        location=TEXT,
        speed=NUMBER,
        direction=TEXT,
        make=TEXT,
        model=TEXT,
        year=WHOLE,
        fuelType=TEXT,
    ),
)
GPS = Feed(
    "gps",
    build_schema(
        id=TEXT,
        deviceId=TEXT,
        timestamp=TIME,
        speed=NUMBER,
        direction=TEXT,
        vehicleType=TEXT,
    ),
)
TRAFFIC = Feed(
    "traffic",
    build_schema(
        id=TEXT,
        deviceId=TEXT,
        cameraId=WHOLE,
        location=TEXT,
        timestamp=TIME,
        snapshot=TEXT,
    ),
)
WEATHER = Feed(
    "weather",
    build_schema(
        id=TEXT,
        deviceId=TEXT,
        location=TEXT,
        timestamp=TIME,
        temperature=NUMBER,
        weatherCondition=TEXT,
        precipitation=NUMBER,
        windSpeed=NUMBER,
        humidity=WHOLE,
        airQualityIndex=NUMBER,
    ),
)
EMERGENCY = Feed(
    "emergency",
    build_schema(
        id=TEXT,
        deviceId=TEXT,
        incidentId=TEXT,
        type=TEXT,
        timestamp=TIME,
        location=TEXT,
        status=TEXT,
        description=TEXT,
    ),
)

FEEDS = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}

# Producer-side schema: one wide row per tick, before it is split into feeds.
READING_SCHEMA = build_schema(
    reading_id=LongType(),
    timestamp=TIME,
    year=WHOLE,
    **dict.fromkeys(["latitude", "longitude", "speed", "gpsSpeed"], NUMBER),
    **dict.fromkeys(
        ["temperature", "precipitation", "windSpeed", "airQualityIndex"], NUMBER
    ),
    **dict.fromkeys(
        [
            "deviceId",
            "direction",
            "make",
            "model",
            "fuelType",
            "vehicleType",
            "cameraId",
        ],
        TEXT,
    ),
    **dict.fromkeys(
        ["snapshot", "weatherCondition", "incidentId", "type", "status", "description"],
        TEXT,
    ),
)
