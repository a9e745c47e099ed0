"""DuckDB reference queries for the movement jobs."""

from fleetlake.plans.shared_sql import (
    HOPS,
    KM_TO_DESTINATION,
    KM_TO_ORIGIN,
    POINTS,
    TRIP_POINTS,
    VEHICLE_ROWS,
    km,
    seconds,
    max_speed_per_tick,
    filter_valid_ticks,
    with_position,
)

_DEVICE_TIME_WINDOW = "(PARTITION BY deviceId ORDER BY timestamp)"
_GAP_S = seconds(f"lag(timestamp) OVER {_DEVICE_TIME_WINDOW}", "timestamp")

ARRIVAL_DETECT = f"""
    SELECT deviceId, min(timestamp) AS arrived_at FROM {POINTS} WHERE {KM_TO_DESTINATION} <= 5 GROUP BY deviceId
"""

ROUTE_PROGRESS = f"""
    SELECT deviceId, timestamp, lat, lon, progress,
           {km("lat", "lon", "34.0522 + progress * rise", "-118.2437 + progress * run")} AS off_route_km,
           {KM_TO_DESTINATION} AS remaining_km
    FROM (SELECT *, 32.7157::DOUBLE - 34.0522 AS rise, -117.1647::DOUBLE + 118.2437 AS run,
                 ((lat - 34.0522) * rise + (lon + 118.2437) * run) / (rise * rise + run * run) AS along,
                 least(greatest(along, 0), 1) AS progress
          FROM {POINTS})
"""

TRIP_SEGMENTS = f"""
    SELECT deviceId, number - 1 AS segment, from_time AS start_time, timestamp AS end_time,
           hop_km AS distance_km, hop_s AS elapsed_s, hop_km / nullif(hop_s, 0) * 3600 AS implied_kmh,
           CASE WHEN lat <> from_lat OR lon <> from_lon THEN bearing END AS bearing_deg
    FROM {HOPS} WHERE number > 1
"""

TRIP_SUMMARY = f"""
    SELECT deviceId, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS ticks,
           avg(speed) AS mean_speed, max(speed) AS top_speed
    FROM (SELECT *, count(*) FILTER (silence > 180) OVER {_DEVICE_TIME_WINDOW} AS trip
          FROM (SELECT *, {_GAP_S} AS silence FROM {max_speed_per_tick(VEHICLE_ROWS)}))
    GROUP BY deviceId, trip
"""

JOURNEY_TIMES = f"""
    WITH hops AS {HOPS}, legs AS (
        SELECT deviceId, lag(number) OVER visits AS first_number, number AS last_number,
               lag(timestamp) OVER visits AS left_at, timestamp AS arrived_at,
               {seconds("left_at", "arrived_at")} / 60 AS minutes
        FROM (SELECT *, {KM_TO_ORIGIN} <= 5 AS at_origin, {KM_TO_DESTINATION} <= 5 AS at_destination FROM hops)
        WHERE at_origin OR at_destination
        WINDOW visits AS (PARTITION BY deviceId ORDER BY number)
        QUALIFY at_destination AND lag(at_origin) OVER visits AND minutes BETWEEN 40 AND 360)
    SELECT deviceId, left_at, arrived_at, minutes, count(*) + 1 AS points, max(hop_s) AS longest_gap_s
    FROM legs JOIN hops USING (deviceId) WHERE number > first_number AND number <= last_number
    GROUP BY deviceId, left_at, arrived_at, minutes
"""

TRIP_FLOWS = f"""
    WITH trips AS (
        SELECT deviceId, {seconds("min(timestamp)", "max(timestamp)")} / 60 AS minutes,
               floor(arg_min(lat, number) / 0.05)::INT AS from_y, floor(arg_min(lon, number) / 0.05)::INT AS from_x,
               floor(arg_max(lat, number) / 0.05)::INT AS to_y, floor(arg_max(lon, number) / 0.05)::INT AS to_x
        FROM {TRIP_POINTS} GROUP BY deviceId, trip HAVING count(*) > 1)
    SELECT from_y, from_x, to_y, to_x, count(*) AS trips, count(DISTINCT deviceId) AS vehicles,
           avg(minutes) AS mean_minutes, median(minutes) AS median_minutes
    FROM trips GROUP BY ALL
"""

STOP_DETECTION = f"""
    WITH used AS (SELECT * FROM {with_position(filter_valid_ticks(VEHICLE_ROWS))} WHERE speed IS NOT NULL),
    ticks AS (SELECT deviceId, timestamp, bool_and(speed = 0) AS still FROM used GROUP BY ALL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER {_DEVICE_TIME_WINDOW} AS run
        FROM (SELECT *, still <> lag(still) OVER {_DEVICE_TIME_WINDOW} OR {_GAP_S} > 180 AS opens FROM ticks))
    SELECT deviceId, min(timestamp) AS start_time, max(timestamp) AS end_time,
           {seconds("start_time", "end_time")} AS duration_s, count(DISTINCT timestamp) AS ticks,
           avg(lat) AS lat, avg(lon) AS lon
    FROM numbered JOIN (SELECT DISTINCT deviceId, timestamp, lat, lon FROM used) USING (deviceId, timestamp)
    WHERE still GROUP BY deviceId, run HAVING duration_s >= 120
"""

TRACK_RESAMPLE = f"""
    WITH kept AS (
        SELECT * FROM {POINTS} QUALIFY row_number() OVER (PARTITION BY deviceId, timestamp ORDER BY lat, lon) = 1
    ), gaps AS (
        SELECT *, lead(struct_pack(timestamp, lat, lon)) OVER {_DEVICE_TIME_WINDOW} AS later,
               {seconds("timestamp", "later['timestamp']")} AS gap_s
        FROM kept QUALIFY gap_s <= 180
    ), between_points AS (
        SELECT *, date_trunc('minute', timestamp) + to_minutes(step) AS minute_time,
               {seconds("timestamp", "minute_time")} / gap_s AS fraction
        FROM gaps, range(1, 4) AS steps(step))
    SELECT deviceId, timestamp AS minute_time, lat, lon, false AS interpolated
    FROM kept WHERE timestamp = date_trunc('minute', timestamp)
    UNION ALL
    SELECT deviceId, minute_time, lat + (later.lat - lat) * fraction, lon + (later.lon - lon) * fraction, true
    FROM between_points WHERE minute_time < later.timestamp
"""
