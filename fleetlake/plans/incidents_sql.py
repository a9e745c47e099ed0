"""DuckDB SQL reference queries for the incident jobs."""

from fleetlake.plans.shared_sql import (
    EMERGENCY_ROWS,
    FRAMES,
    IS_INCIDENT,
    POINTS,
    POSITIONS,
    VEHICLE_ROWS,
    WEATHER_ROWS,
    cells,
    km,
    filter_valid_locations,
    max_speed_per_tick,
    filter_valid_ticks,
)


def _reports(condition: str = "true") -> str:
    return f"""(
        SELECT DISTINCT incidentId, deviceId, timestamp, location, type, lat, lon
        FROM {filter_valid_locations(filter_valid_ticks(EMERGENCY_ROWS))} WHERE incidentId IS NOT NULL AND {IS_INCIDENT} AND {condition})"""


def _within_time_range(before_s: int, after_s: int) -> str:
    return f"p.timestamp BETWEEN r.timestamp - to_seconds({before_s}) AND r.timestamp + to_seconds({after_s})"


_ACTIVE_REPORTS = _reports("status = 'Active'")
_REPORT_COLUMNS = "r.incidentId, r.deviceId, r.timestamp, r.location, r.type"
_DISTANCE_KM = km("r.lat", "r.lon", "p.lat", "p.lon")

INCIDENT_RATE_BY_WEATHER = f"""
    WITH rates AS (
        SELECT weatherCondition, count(DISTINCT tick) AS ticks,
               count(DISTINCT tick) FILTER (type = 'Accident') AS accidents,
               count(DISTINCT tick) FILTER (type = 'Fire') AS fires,
               count(DISTINCT tick) FILTER (type = 'Medical') AS medical,
               count(DISTINCT tick) FILTER (type = 'Police') AS police,
               count(DISTINCT tick) FILTER ({IS_INCIDENT}) AS incident_ticks,
               1000 * incident_ticks / ticks AS rate_per_1000
        FROM (SELECT weatherCondition, type, (deviceId, timestamp) AS tick
              FROM {WEATHER_ROWS} JOIN {EMERGENCY_ROWS} USING (deviceId, timestamp))
        WHERE weatherCondition IN ('Sunny', 'Cloudy', 'Rain', 'Snow') GROUP BY weatherCondition)
    SELECT *, rate_per_1000 / nullif((SELECT rate_per_1000 FROM rates WHERE weatherCondition = 'Sunny'), 0)
           AS relative_to_sunny
    FROM rates
"""

VEHICLES_NEAR_INCIDENT = f"""
    SELECT {_REPORT_COLUMNS}, count(DISTINCT p.deviceId) AS vehicles, min({_DISTANCE_KM}) AS nearest_km
    FROM {_ACTIVE_REPORTS} r
    LEFT JOIN {POINTS} p ON {_within_time_range(0, 120)} AND p.deviceId <> r.deviceId AND {_DISTANCE_KM} <= 0.5
    GROUP BY ALL
"""

NEAREST_RESPONDERS = f"""
    WITH last_known AS (
        SELECT {_REPORT_COLUMNS}, p.deviceId AS responder, p.timestamp AS seen_at, {_DISTANCE_KM} AS distance_km
        FROM {_ACTIVE_REPORTS} r JOIN {POINTS} p ON {_within_time_range(120, 0)} AND p.deviceId <> r.deviceId
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {_REPORT_COLUMNS}, p.deviceId ORDER BY p.timestamp DESC, p.lat DESC, p.lon DESC))
    SELECT {_REPORT_COLUMNS},
           (row_number() OVER (PARTITION BY {_REPORT_COLUMNS} ORDER BY round(distance_km, 6), responder))::INT AS rank,
           responder, seen_at, distance_km
    FROM last_known r WHERE distance_km <= 5 QUALIFY rank <= 3
"""

INCIDENT_SPEED_IMPACT = f"""
    WITH readings AS (
        SELECT DISTINCT deviceId, timestamp, lat, lon, speed FROM {POSITIONS} WHERE speed BETWEEN 0 AND 250)
    SELECT {_REPORT_COLUMNS},
           count(speed) FILTER (p.timestamp < r.timestamp) AS readings_before,
           count(speed) FILTER (p.timestamp >= r.timestamp) AS readings_after,
           avg(speed) FILTER (p.timestamp < r.timestamp) AS speed_before,
           avg(speed) FILTER (p.timestamp >= r.timestamp) AS speed_after,
           speed_after / nullif(speed_before, 0) AS speed_ratio
    FROM {_ACTIVE_REPORTS} r LEFT JOIN readings p
        ON {_within_time_range(600, 600)} AND p.timestamp <> r.timestamp + to_seconds(600) AND {_DISTANCE_KM} <= 1
    GROUP BY {_REPORT_COLUMNS}
"""

ACCIDENT_EVIDENCE = f"""
    SELECT r.incidentId, r.deviceId, r.timestamp AS reported_at, p.timestamp AS frame_time, snapshot, speed
    FROM (SELECT DISTINCT incidentId, deviceId, timestamp FROM {filter_valid_ticks(EMERGENCY_ROWS)}
          WHERE type = 'Accident' AND incidentId IS NOT NULL) r
    LEFT JOIN (SELECT * FROM {FRAMES} LEFT JOIN {max_speed_per_tick(VEHICLE_ROWS)} USING (deviceId, timestamp)) p
        ON p.deviceId = r.deviceId AND {_within_time_range(120, 120)}
"""

INCIDENT_BLACKSPOTS = f"""
    WITH reported AS (
        SELECT {cells(0.01)}, count(DISTINCT incidentId) AS incidents,
               count(DISTINCT incidentId) FILTER (type = 'Accident') AS accidents
        FROM {filter_valid_locations(EMERGENCY_ROWS)} WHERE {IS_INCIDENT} GROUP BY ALL HAVING incidents > 0
    ), driven AS (SELECT {cells(0.01)}, count(*) AS points FROM {POINTS} GROUP BY ALL HAVING points >= 5)
    SELECT (row_number() OVER (ORDER BY rate_per_1000 DESC, incidents DESC, cell_y, cell_x))::INT AS rank, *
    FROM (SELECT *, 1000 * incidents / points AS rate_per_1000 FROM reported JOIN driven USING (cell_y, cell_x))
    QUALIFY rank <= 20
"""

INCIDENT_CLUSTERS = f"""
    WITH RECURSIVE all_reports AS {_reports()}, links AS (
        SELECT DISTINCT r.incidentId, p.incidentId AS other
        FROM all_reports r JOIN all_reports p ON r.type = p.type AND {_within_time_range(300, 300)} AND {_DISTANCE_KM} <= 0.5
    ), reach AS (
        SELECT * FROM links
        UNION SELECT reach.incidentId, links.other FROM reach JOIN links ON reach.other = links.incidentId)
    SELECT event_id, count(*) AS reports, count(DISTINCT deviceId) AS devices, min(timestamp) AS first_time,
           max(timestamp) AS last_time, avg(lat) AS lat, avg(lon) AS lon
    FROM all_reports JOIN (SELECT incidentId, min(other) AS event_id FROM reach GROUP BY ALL) USING (incidentId)
    GROUP BY event_id
"""
