"""DuckDB SQL fragments shared by the reference queries. Timestamps are timezone-naive UTC."""

from collections.abc import Callable

from fleetlake.feeds import (
    EMERGENCY,
    FEEDS,
    GPS,
    NUMBER,
    TIME,
    TRAFFIC,
    VEHICLE,
    WEATHER,
    WHOLE,
    Feed,
)

IS_INCIDENT = "type IN ('Accident', 'Fire', 'Medical', 'Police')"
TRACK_WINDOW = "(PARTITION BY deviceId ORDER BY timestamp, lat, lon)"


def utc(timestamp_expr: str) -> str:
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def seconds(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""(2 * 6371.0088 * asin(sqrt(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))))"""


def cells(cell_size_deg: float = 0.05) -> str:
    return f"floor(lat / {cell_size_deg})::INT AS cell_y, floor(lon / {cell_size_deg})::INT AS cell_x"


def union_all_feeds(build_query: Callable[[Feed], str]) -> str:
    return "(" + " UNION ALL ".join(f"({build_query(feed)})" for feed in FEEDS) + ")"


def landed(feed: Feed) -> str:
    return f"(SELECT * REPLACE ({utc('timestamp')} AS timestamp) FROM {feed.table})"


def sent(feed: Feed) -> str:
    """Return SQL for a feed's messages with ``value`` parsed into ``body``, which is null unless a JSON object."""
    return f"""(
        SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS body
        FROM (SELECT *, TRY_CAST(try(decode(value)) AS JSON) AS parsed FROM {feed.name}_messages))"""


def field(name: str, data_type: object = None) -> str:
    """Return SQL that extracts a field from ``body`` as the given Spark type, defaulting to string."""
    json_type = f"json_type(body, '$.{name}')"
    raw_value = f"(body ->> '$.{name}')"
    is_integer = f"{json_type} IN ('BIGINT', 'UBIGINT')"
    if data_type == NUMBER:
        return f"CASE WHEN {is_integer} OR {json_type} = 'DOUBLE' THEN {raw_value}::DOUBLE END"
    if data_type == WHOLE:
        return f"CASE WHEN {is_integer} THEN TRY_CAST({raw_value} AS INT) END"
    if data_type == TIME:
        naive_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
        return utc(rf"""CASE WHEN {is_integer} THEN to_timestamp({raw_value}::BIGINT)
                WHEN {raw_value} SIMILAR TO '{naive_pattern}' THEN TRY_CAST({raw_value} || 'Z' AS TIMESTAMPTZ)
                WHEN {raw_value} SIMILAR TO '{naive_pattern}(Z|[-+]\d\d:\d\d)' THEN TRY_CAST({raw_value} AS TIMESTAMPTZ)
            END""")
    return raw_value


def decoded(feed: Feed, *passthrough_cols: str) -> str:
    field_exprs = (
        f'{field(column.name, column.dataType)} AS "{column.name}"'
        for column in feed.schema
    )
    return f"(SELECT {', '.join([*passthrough_cols, *field_exprs])} FROM {sent(feed)})"


def with_position(relation: str) -> str:
    """Return SQL that adds ``lat`` and ``lon``, which are null unless ``location`` is a valid coordinate pair."""
    return f"""(
        SELECT * EXCLUDE (pair, valid), CASE WHEN valid THEN (pair ->> 0)::DOUBLE END AS lat,
               CASE WHEN valid THEN (pair ->> 1)::DOUBLE END AS lon
        FROM (SELECT *, TRY_CAST(location AS JSON) AS pair,
                     json_array_length(pair) = 2
                     AND json_type(pair, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     AND json_type(pair, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                     AND abs(TRY_CAST(pair ->> 0 AS DOUBLE)) <= 90
                     AND abs(TRY_CAST(pair ->> 1 AS DOUBLE)) <= 180 AS valid
              FROM {relation}))"""


def filter_valid_locations(relation: str) -> str:
    return f"(SELECT * FROM {with_position(relation)} WHERE lat IS NOT NULL)"


def filter_valid_ticks(relation: str) -> str:
    return f"(SELECT * FROM {relation} WHERE deviceId IS NOT NULL AND timestamp IS NOT NULL)"


def max_speed_per_tick(relation: str) -> str:
    return f"(SELECT deviceId, timestamp, max(speed) AS speed FROM {filter_valid_ticks(relation)} GROUP BY ALL)"


def join_ticks(feed_relations: dict[Feed, str], how: str = "INNER") -> str:
    """Return SQL that joins feeds on ``(deviceId, timestamp)``, prefixing non-key columns with the feed name."""

    def prefix_columns(feed: Feed) -> str:
        aliases = (
            f"{name} AS {feed.name}_{name}"
            for name in feed.columns
            if name not in ("deviceId", "timestamp")
        )
        return f"(SELECT deviceId, timestamp, {', '.join(aliases)} FROM {filter_valid_ticks(feed_relations[feed])})"

    first, *rest = map(prefix_columns, feed_relations)
    return f"SELECT * FROM {first} " + " ".join(
        f"{how} JOIN {right} USING (deviceId, timestamp)" for right in rest
    )


VEHICLE_ROWS = landed(VEHICLE)
GPS_ROWS = landed(GPS)
TRAFFIC_ROWS = landed(TRAFFIC)
WEATHER_ROWS = landed(WEATHER)
EMERGENCY_ROWS = landed(EMERGENCY)

POSITIONS = filter_valid_locations(filter_valid_ticks(VEHICLE_ROWS))
POINTS = f"(SELECT DISTINCT deviceId, timestamp, lat, lon FROM {POSITIONS})"
FRAMES = f"""(
    SELECT deviceId, timestamp, min(snapshot) AS snapshot
    FROM {filter_valid_ticks(TRAFFIC_ROWS)} WHERE snapshot <> '' GROUP BY ALL)"""

KM_TO_ORIGIN = km("lat", "lon", "34.0522::DOUBLE", "-118.2437::DOUBLE")
KM_TO_DESTINATION = km("lat", "lon", "32.7157::DOUBLE", "-117.1647::DOUBLE")

# Each point with its row number in the device's track and metrics for the segment from the previous point.
HOPS = f"""(
    SELECT *, {km("from_lat", "from_lon", "lat", "lon")} AS hop_km, {seconds("from_time", "timestamp")} AS hop_s,
           coalesce(hop_s > 0 AND hop_s <= 180 AND hop_km / hop_s * 3600 <= 250, false) AS plausible,
           (degrees(atan2(sin(radians(lon - from_lon)) * cos(radians(lat)),
                          cos(radians(from_lat)) * sin(radians(lat))
                          - sin(radians(from_lat)) * cos(radians(lat)) * cos(radians(lon - from_lon))))
            + 360) % 360 AS bearing
    FROM (SELECT *, row_number() OVER track AS number, lag(timestamp) OVER track AS from_time,
                 lag(lat) OVER track AS from_lat, lag(lon) OVER track AS from_lon
          FROM {POINTS} WINDOW track AS {TRACK_WINDOW}))"""

TRIP_POINTS = (
    f"(SELECT *, count(*) FILTER (hop_s > 180) OVER {TRACK_WINDOW} AS trip FROM {HOPS})"
)
