"""DuckDB SQL reference queries for the weather and air quality jobs."""

from fleetlake.plans.shared_sql import (
    POINTS,
    VEHICLE_ROWS,
    WEATHER_ROWS,
    cells,
    filter_valid_locations,
    seconds,
    max_speed_per_tick,
    filter_valid_ticks,
)

SPEED_BY_WEATHER = f"""
    SELECT weatherCondition, count(*) AS ticks, count(DISTINCT deviceId) AS vehicles, avg(speed) AS mean_speed
    FROM {max_speed_per_tick(VEHICLE_ROWS)}
    JOIN (SELECT DISTINCT deviceId, timestamp, weatherCondition FROM {WEATHER_ROWS}) USING (deviceId, timestamp)
    GROUP BY weatherCondition
"""

ENVIRONMENT_GRID = f"""
    WITH used AS (
        SELECT *, date_trunc('hour', timestamp) AS hour_start, {cells()}
        FROM (SELECT DISTINCT * FROM {filter_valid_locations(WEATHER_ROWS)} WHERE timestamp IS NOT NULL)
    ), grid AS (
        SELECT hour_start, cell_y, cell_x, count(*) AS readings,
               avg(precipitation) FILTER (precipitation BETWEEN 0 AND 25) AS mean_precipitation,
               max(windSpeed) FILTER (windSpeed BETWEEN 0 AND 100) AS top_wind,
               avg(airQualityIndex) FILTER (airQualityIndex BETWEEN 0 AND 500) AS mean_aqi
        FROM used GROUP BY ALL
    ), commonest AS (
        SELECT hour_start, cell_y, cell_x, first(weatherCondition ORDER BY n DESC, weatherCondition) AS main_condition
        FROM (SELECT hour_start, cell_y, cell_x, weatherCondition, count(*) AS n FROM used
              WHERE weatherCondition IN ('Sunny', 'Cloudy', 'Rain', 'Snow') GROUP BY ALL)
        GROUP BY ALL
    ), hour_before AS (
        SELECT hour_start + INTERVAL 1 HOUR AS hour_start, cell_y, cell_x, mean_aqi AS previous_aqi FROM grid)
    SELECT hour_start, cell_y, cell_x, readings, main_condition, mean_precipitation, top_wind, mean_aqi, previous_aqi
    FROM grid LEFT JOIN commonest USING (hour_start, cell_y, cell_x)
    LEFT JOIN hour_before USING (hour_start, cell_y, cell_x)
"""

NEARBY_TEMPERATURE_ASOF = f"""
    WITH measurements AS (
        SELECT {cells()}, timestamp AS measured_at, min(temperature) AS lowest FROM {filter_valid_locations(WEATHER_ROWS)}
        WHERE timestamp IS NOT NULL AND temperature BETWEEN -50 AND 60 GROUP BY ALL)
    SELECT deviceId, timestamp, lat, lon,
           CASE WHEN {seconds("m.measured_at", "timestamp")} <= 900 THEN m.measured_at END AS measured_at,
           CASE WHEN {seconds("m.measured_at", "timestamp")} <= 900 THEN lowest END AS temperature
    FROM (SELECT *, {cells()} FROM {POINTS}) p
    ASOF LEFT JOIN measurements m ON p.cell_y = m.cell_y AND p.cell_x = m.cell_x AND timestamp >= m.measured_at
"""

AIR_QUALITY_EXPOSURE = f"""
    WITH timed AS (
        SELECT *, {seconds("timestamp", "lead(timestamp) OVER in_time")} AS until_next,
               CASE WHEN until_next <= 180 THEN until_next ELSE 0 END AS lasts,
               avg(aqi) OVER (in_time RANGE BETWEEN INTERVAL 900 SECOND PRECEDING AND CURRENT ROW) AS recent
        FROM (SELECT deviceId, timestamp, max(airQualityIndex) AS aqi FROM {filter_valid_ticks(WEATHER_ROWS)}
              WHERE airQualityIndex BETWEEN 0 AND 500 GROUP BY ALL)
        WINDOW in_time AS (PARTITION BY deviceId ORDER BY timestamp))
    SELECT deviceId, timestamp::DATE AS day, count(*) AS readings, sum(lasts) AS exposed_s,
           sum(aqi * lasts) / nullif(sum(lasts), 0) AS weighted_aqi,
           coalesce(sum(lasts) FILTER (aqi > 150), 0) AS unhealthy_s, max(recent) AS peak_15min_aqi
    FROM timed GROUP BY deviceId, day
"""
