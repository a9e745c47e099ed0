"""DuckDB SQL reference queries for the streaming jobs' output after processing a single backlog."""

from fleetlake.feeds import EMERGENCY, FEEDS, GPS, VEHICLE, WEATHER
from fleetlake.plans.shared_sql import (
    TRACK_WINDOW,
    IS_INCIDENT,
    KM_TO_DESTINATION,
    POINTS,
    TRIP_POINTS,
    VEHICLE_ROWS,
    cells,
    decoded,
    join_ticks,
    km,
    filter_valid_locations,
    max_speed_per_tick,
    filter_valid_ticks,
)

_LIVE_POSITIONS = filter_valid_locations(filter_valid_ticks(decoded(VEHICLE)))


def _in_closed_windows(relation: str) -> str:
    """Build a subquery for rows whose five-minute window ends at least two minutes before the latest event time."""
    return f"""(
        SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start FROM {relation}
        QUALIFY window_start + INTERVAL 7 MINUTE <= max(timestamp) OVER ())"""


RECORD_DEDUP_STREAM = f"SELECT DISTINCT * FROM {decoded(GPS)} WHERE id IS NOT NULL AND timestamp IS NOT NULL"

TICK_JOIN_STREAM = join_ticks(
    {feed: f"(SELECT DISTINCT * FROM {decoded(feed)})" for feed in FEEDS}
)

TICK_JOIN_STREAM_LEFT = f"""
    {join_ticks({feed: decoded(feed) for feed in (VEHICLE, WEATHER)}, "LEFT")}
    WHERE timestamp <= (SELECT max(timestamp) - INTERVAL 3 MINUTE FROM {filter_valid_ticks(decoded(VEHICLE))})
      AND timestamp <= (SELECT max(timestamp) - INTERVAL 3 MINUTE FROM {filter_valid_ticks(decoded(WEATHER))})
"""

LATEST_POSITION = f"""
    SELECT deviceId, timestamp, id, lat, lon, speed FROM {_LIVE_POSITIONS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY deviceId ORDER BY timestamp DESC, id DESC NULLS LAST, lat DESC, lon DESC, speed DESC NULLS LAST)
"""

WEATHER_WINDOWS = f"""
    SELECT window_start, weatherCondition, count(*) AS readings, avg(temperature) AS mean_temperature,
           avg(precipitation) AS mean_precipitation, max(windSpeed) AS top_wind, max(airQualityIndex) AS top_aqi
    FROM {_in_closed_windows(decoded(WEATHER))} GROUP BY ALL
"""

INCIDENT_MONITOR = f"""
    SELECT window_start, type, count(*) AS reports, count(*) FILTER (status = 'Active') AS active,
           count(*) FILTER (status = 'Resolved') AS resolved
    FROM {_in_closed_windows(f"(SELECT * FROM {decoded(EMERGENCY)} WHERE {IS_INCIDENT})")} GROUP BY ALL
"""


def _filter_moving(relation: str) -> str:
    return f"(SELECT *, {cells()} FROM {filter_valid_locations(relation)} WHERE timestamp IS NOT NULL AND speed > 0 AND speed <= 250)"


CONGESTION_ALERTS_STREAM = f"""
    SELECT * FROM (SELECT window_start, cell_y, cell_x, count(*) AS readings, avg(speed) AS mean_speed
                   FROM {_in_closed_windows(_filter_moving(decoded(VEHICLE)))} GROUP BY ALL)
    JOIN (SELECT cell_y, cell_x, avg(speed) AS usual_speed FROM {_filter_moving(VEHICLE_ROWS)} GROUP BY ALL)
        USING (cell_y, cell_x)
    WHERE readings >= 3 AND mean_speed < 0.7 * usual_speed
"""

INCIDENT_WARNINGS_STREAM = f"""
    SELECT incidentId, type, r.timestamp AS reported_at, p.deviceId, p.timestamp AS seen_at,
           {km("r.lat", "r.lon", "p.lat", "p.lon")} AS distance_km
    FROM {filter_valid_locations(filter_valid_ticks(decoded(EMERGENCY)))} r
    JOIN {_LIVE_POSITIONS} p ON p.timestamp BETWEEN r.timestamp AND r.timestamp + INTERVAL 2 MINUTE
    WHERE incidentId IS NOT NULL AND status = 'Active' AND {IS_INCIDENT}
      AND p.deviceId <> r.deviceId AND distance_km <= 2
"""

SILENT_DEVICE_ALERTS = f"""
    SELECT deviceId, timestamp AS last_seen, speed AS last_speed, timestamp + INTERVAL 3 MINUTE AS due_at
    FROM {max_speed_per_tick(decoded(VEHICLE))}
    QUALIFY speed > 0 AND coalesce(lead(timestamp) OVER (PARTITION BY deviceId ORDER BY timestamp) > due_at, true)
        AND timestamp + INTERVAL 5 MINUTE < max(timestamp) OVER ()
"""

TRIP_SESSIONS_STREAM = f"""
    SELECT deviceId, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS points,
           coalesce(sum(hop_km) FILTER (plausible), 0) AS distance_km
    FROM {TRIP_POINTS} GROUP BY deviceId, trip
    QUALIFY end_time + INTERVAL 5 MINUTE < max(end_time) OVER ()
"""

ARRIVAL_ALERTS_STREAM = f"""
    WITH marked AS (SELECT *, {KM_TO_DESTINATION} <= 5 AS inside FROM {POINTS})
    SELECT deviceId, timestamp, lat, lon, CASE WHEN inside THEN 'enter' ELSE 'leave' END AS event,
           count(*) FILTER (inside) OVER {TRACK_WINDOW} AS visit
    FROM (SELECT * FROM marked QUALIFY inside <> lag(inside, 1, false) OVER {TRACK_WINDOW})
    WHERE timestamp < (SELECT max(timestamp) - INTERVAL 3 MINUTE FROM marked)
"""
