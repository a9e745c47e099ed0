"""Builders for small test inputs. Rows are dictionaries; omitted columns default to null."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.feeds import FEEDS, Feed

START = datetime(2024, 3, 10, 22, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MESSAGE_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "value": pa.binary(),
        "topic": pa.string(),
        "partition_id": pa.int64(),
        "msg_offset": pa.int64(),
        "broker_time": _TIMESTAMP_TYPE,
    }
)
READING_SCHEMA = pa.schema(
    {
        "reading_id": pa.int64(),
        "timestamp": _TIMESTAMP_TYPE,
        "year": pa.int32(),
        **dict.fromkeys(["latitude", "longitude", "speed", "gpsSpeed"], pa.float64()),
        **dict.fromkeys(
            ["temperature", "precipitation", "windSpeed", "airQualityIndex"],
            pa.float64(),
        ),
        **dict.fromkeys(
            ["deviceId", "direction", "make", "model", "fuelType", "vehicleType"],
            pa.string(),
        ),
        **dict.fromkeys(["cameraId", "snapshot", "weatherCondition"], pa.string()),
        **dict.fromkeys(["incidentId", "type", "status", "description"], pa.string()),
    }
)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def plain(seconds: float) -> datetime:
    """Return ``at(seconds)`` as a naive datetime, matching the timestamps from ``collect_rows``."""
    return at(seconds).replace(tzinfo=None)


def make_tick(
    device: str,
    seconds: float,
    lat: float | None = None,
    lon: float | None = None,
    **fields,
) -> dict:
    location = None if lat is None else f"[{lat},{lon}]"
    return {
        "id": f"{device}/{seconds}",
        "deviceId": device,
        "timestamp": at(seconds),
        "location": location,
        **fields,
    }


def to_arrow_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(feed.schema))


def records(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(feed, rows))


def payload(feed: Feed, row: dict) -> bytes:
    """Serialize a record to the JSON payload its device would send."""
    fields = {name: row.get(name) for name in feed.columns}
    if fields["timestamp"]:
        fields["timestamp"] = fields["timestamp"].replace(tzinfo=None).isoformat()
    if (fields.get("location") or "").startswith("["):
        fields["location"] = json.loads(fields["location"])
    return json.dumps(fields).encode()


def as_messages(feed: Feed, values: Sequence[bytes | None]) -> pa.Table:
    rows = [
        {
            "value": value,
            "topic": feed.table,
            "partition_id": n % 3,
            "msg_offset": n * 97,
            "broker_time": at(n // 4),
        }
        for n, value in enumerate(values)
    ]
    return pa.Table.from_pylist(rows, MESSAGE_SCHEMA)


def messages(
    spark: SparkSession, feed: Feed, values: Sequence[bytes | None]
) -> DataFrame:
    return spark.createDataFrame(as_messages(feed, values))


def create_df(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def append_parquet_file(directory: Path, table: pa.Table) -> None:
    """Write ``table`` as a new part file in a Parquet directory."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, directory / f"part-{len(list(directory.iterdir()))}.parquet")


def write_tables(
    directory: Path,
    landed_rows: Mapping[Feed, Sequence[dict]],
    payloads: Mapping[Feed, Sequence[bytes | None]],
    readings: Sequence[dict] = (),
) -> str:
    """Append landed rows, messages and readings to the input tables in ``directory``, and return its path."""
    for feed in FEEDS:
        append_parquet_file(
            directory / f"{feed.table}.parquet",
            to_arrow_table(feed, landed_rows.get(feed, [])),
        )
        append_parquet_file(
            directory / f"{feed.name}_messages.parquet",
            as_messages(feed, payloads.get(feed, [])),
        )
    append_parquet_file(
        directory / "sensor_readings.parquet",
        pa.Table.from_pylist(list(readings), READING_SCHEMA),
    )
    return str(directory)
