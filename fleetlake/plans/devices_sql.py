"""DuckDB SQL reference queries for the device health jobs."""

from fleetlake.plans.shared_sql import (
    TRACK_WINDOW,
    FRAMES,
    GPS_ROWS,
    HOPS,
    POINTS,
    POSITIONS,
    VEHICLE_ROWS,
    WEATHER_ROWS,
    cells,
    decoded,
    union_all_feeds,
    km,
    filter_valid_locations,
    seconds,
    max_speed_per_tick,
    filter_valid_ticks,
)

CADENCE_GAPS = f"""
    SELECT deviceId, lag(timestamp) OVER (PARTITION BY deviceId ORDER BY timestamp) AS gap_start,
           timestamp AS gap_end, {seconds("gap_start", "gap_end")} AS gap_s
    FROM {max_speed_per_tick(VEHICLE_ROWS)} QUALIFY gap_s > 60
"""

_SENT_TICKS = union_all_feeds(
    lambda feed: f"SELECT deviceId, timestamp, broker_time FROM {decoded(feed, 'broker_time')}"
)
CLOCK_CHECK = f"""
    SELECT deviceId, count(*) AS messages, count(*) FILTER (lead_s > 30) AS ahead,
           count(*) FILTER (lead_s < -365 * 86400) AS reset, max(lead_s) AS greatest_lead_s
    FROM (SELECT deviceId, {seconds("broker_time", "timestamp")} AS lead_s FROM {filter_valid_ticks(_SENT_TICKS)})
    GROUP BY deviceId
"""

THERMOMETER_BIAS = f"""
    WITH votes AS (
        SELECT {cells(0.25)}, date_trunc('hour', timestamp) AS hour_start, deviceId, avg(temperature) AS temperature
        FROM (SELECT DISTINCT deviceId, timestamp, lat, lon, temperature FROM {filter_valid_locations(filter_valid_ticks(WEATHER_ROWS))}
              WHERE temperature BETWEEN -50 AND 60)
        GROUP BY ALL
    ), compared AS (
        SELECT own.deviceId, own.temperature - avg(peer.temperature) AS excess
        FROM votes own JOIN votes peer USING (cell_y, cell_x, hour_start) WHERE own.deviceId <> peer.deviceId
        GROUP BY cell_y, cell_x, hour_start, own.deviceId, own.temperature HAVING count(*) >= 2)
    SELECT deviceId, count(*) AS comparisons, avg(excess) AS bias, stddev_samp(excess) AS bias_sd
    FROM compared GROUP BY deviceId
"""

GPS_SPEED_CHECK = f"""
    SELECT deviceId, count(*) AS matched_ticks, avg(difference) AS mean_abs_diff,
           max(difference) AS max_abs_diff, count(*) FILTER (difference > 20) AS ticks_over
    FROM (SELECT deviceId, round(abs(vehicle.speed - gps.speed), 6) AS difference
          FROM {max_speed_per_tick(VEHICLE_ROWS)} vehicle JOIN {max_speed_per_tick(GPS_ROWS)} gps USING (deviceId, timestamp))
    WHERE difference IS NOT NULL GROUP BY deviceId
"""

GPS_SPEED_SMOOTHING = f"""
    WITH RECURSIVE timed AS (
        SELECT *, {seconds("lag(timestamp) OVER (PARTITION BY deviceId ORDER BY timestamp)", "timestamp")} AS gap,
               row_number() OVER (ORDER BY deviceId, timestamp) AS number
        FROM {max_speed_per_tick(f"(SELECT * FROM {GPS_ROWS} WHERE speed BETWEEN 0 AND 250)")}
    ), filtered AS (
        SELECT number, speed AS smoothed_speed, 25::DOUBLE AS variance FROM timed WHERE gap IS NULL OR gap > 180
        UNION ALL
        SELECT number, (1 - gain) * smoothed_speed + gain * speed, (1 - gain) * predicted
        FROM (SELECT timed.number, speed, smoothed_speed, variance + gap AS predicted,
                     predicted / (predicted + 25) AS gain
              FROM filtered JOIN timed ON timed.number = filtered.number + 1 AND gap <= 180))
    SELECT deviceId, timestamp, speed, smoothed_speed, variance FROM timed JOIN filtered USING (number)
"""

HEADING_CHECK = f"""
    WITH compass(direction, heading) AS (
        VALUES ('North', 0), ('North-East', 45), ('East', 90), ('South-East', 135),
               ('South', 180), ('South-West', 225), ('West', 270), ('North-West', 315)
    ), reported AS (
        SELECT deviceId, timestamp AS from_time, lat AS from_lat, lon AS from_lon,
               arg_min(heading, direction) AS heading
        FROM {POSITIONS} JOIN compass USING (direction) GROUP BY ALL
    ), checked AS (
        SELECT deviceId, heading, least(abs(heading - bearing), 360 - abs(heading - bearing)) AS error_deg
        FROM {HOPS} JOIN reported USING (deviceId, from_time, from_lat, from_lon)
        WHERE plausible AND hop_km >= 0.1)
    SELECT deviceId, count(*) AS hops, count(*) FILTER (error_deg > 45) AS wrong_hops,
           avg(error_deg) AS mean_error_deg, count(DISTINCT heading) AS directions_used
    FROM checked GROUP BY deviceId
"""

FROZEN_CAMERA_RUNS = f"""
    SELECT deviceId, min(timestamp) AS first_time, max(timestamp) AS last_time, count(*) AS frames,
           length(snapshot) AS snapshot_chars
    FROM (SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY timestamp)
                    - row_number() OVER (PARTITION BY deviceId, snapshot ORDER BY timestamp) AS run
          FROM {FRAMES})
    GROUP BY deviceId, snapshot, run HAVING count(*) >= 3
"""


def _km_between(from_point: str, to_point: str) -> str:
    return km(
        f"{from_point}.lat", f"{from_point}.lon", f"{to_point}.lat", f"{to_point}.lon"
    )


def _is_impossible_hop(from_point: str, to_point: str) -> str:
    hours = seconds(f"{from_point}.timestamp", f"{to_point}.timestamp") + " / 3600"
    return f"({_km_between(from_point, to_point)} > greatest(1, 250 * {hours}))"


IMPOSSIBLE_TRAVEL = f"""
    WITH judged AS (
        SELECT *, coalesce({_is_impossible_hop("a", "b")} AND {_is_impossible_hop("b", "c")} AND NOT {_is_impossible_hop("a", "c")}, false)
               AS spike
        FROM (SELECT *, struct_pack(timestamp, lat, lon) AS b, lag(b) OVER track AS a, lead(b) OVER track AS c
              FROM {POINTS} WINDOW track AS {TRACK_WINDOW})
    ), jumps AS (
        SELECT deviceId, count(*) AS jumps, max({_km_between("a", "b")}) AS longest_jump_km
        FROM (SELECT deviceId, b, lag(b) OVER {TRACK_WINDOW} AS a FROM judged WHERE NOT spike)
        WHERE {_is_impossible_hop("a", "b")} GROUP BY deviceId)
    SELECT deviceId, points, spikes, coalesce(jumps.jumps, 0) AS jumps, longest_jump_km
    FROM (SELECT deviceId, count(*) AS points, count(*) FILTER (spike) AS spikes FROM judged GROUP BY deviceId)
    LEFT JOIN jumps USING (deviceId)
"""
