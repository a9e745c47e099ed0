"""DuckDB SQL reference queries for the fleet reporting jobs."""

from fleetlake.feeds import FEEDS, Feed
from fleetlake.plans.shared_sql import (
    EMERGENCY_ROWS,
    HOPS,
    IS_INCIDENT,
    VEHICLE_ROWS,
    join_ticks,
    landed,
    filter_valid_ticks,
)

TICK_JOIN = join_ticks(
    {feed: f"(SELECT DISTINCT * FROM {landed(feed)})" for feed in FEEDS}
)


def _deduplicate_by_tick(feed: Feed) -> str:
    return f"""(
        SELECT * FROM {landed(feed)}
        QUALIFY row_number() OVER (PARTITION BY deviceId, timestamp ORDER BY {", ".join(feed.columns)}) = 1)"""


TICK_JOIN_LEFT = join_ticks(
    {feed: _deduplicate_by_tick(feed) for feed in FEEDS}, "LEFT"
)

FLEET_DAILY_REPORT = f"""
    WITH driving AS (
        SELECT deviceId, timestamp::DATE AS day, count(*) AS points,
               coalesce(sum(hop_km) FILTER (plausible), 0) AS distance_km,
               coalesce(sum(hop_s) FILTER (plausible), 0) / 60 AS road_minutes
        FROM {HOPS} GROUP BY deviceId, day
    ), speeds AS (
        SELECT deviceId, timestamp::DATE AS day, max(speed) AS top_speed
        FROM {VEHICLE_ROWS} WHERE speed BETWEEN 0 AND 250 GROUP BY ALL
    ), reported AS (
        SELECT deviceId, timestamp::DATE AS day, count(DISTINCT incidentId) AS n
        FROM {EMERGENCY_ROWS} WHERE {IS_INCIDENT} GROUP BY ALL)
    SELECT driving.*, top_speed, coalesce(n, 0) AS incidents
    FROM driving LEFT JOIN speeds USING (deviceId, day) LEFT JOIN reported USING (deviceId, day)
"""

FLEET_MIX_ROLLUP = f"""
    SELECT (3 - bit_count(grouping(fuelType, make, model)))::INT AS level, fuelType, make, model,
           count(*) AS records, count(DISTINCT deviceId) AS vehicles,
           avg(speed) FILTER (speed BETWEEN 0 AND 250) AS mean_speed
    FROM (SELECT deviceId, speed,
                 coalesce(nullif(trim(lower(COLUMNS(['fuelType', 'make', 'model'])), ' '), ''), 'unknown')
          FROM (SELECT DISTINCT * FROM {filter_valid_ticks(VEHICLE_ROWS)}))
    GROUP BY ROLLUP (fuelType, make, model)
"""

VEHICLE_PROFILE_HISTORY = f"""
    WITH ticks AS (
        SELECT * FROM (SELECT deviceId, timestamp, year, trim(lower(COLUMNS(['make', 'model', 'fuelType'])), ' ')
                       FROM {filter_valid_ticks(VEHICLE_ROWS)})
        WHERE make <> '' AND model <> '' AND year IS NOT NULL AND fuelType <> ''
        QUALIFY row_number() OVER (PARTITION BY deviceId, timestamp ORDER BY make, model, year, fuelType) = 1
    ), runs AS (
        SELECT deviceId, make, model, year, fuelType, run, min(timestamp) AS valid_from, count(*) AS ticks
        FROM (SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY timestamp) - row_number() OVER (
                  PARTITION BY deviceId, make, model, year, fuelType ORDER BY timestamp) AS run
              FROM ticks)
        GROUP BY ALL)
    SELECT deviceId, row_number() OVER history AS version, make, model, year, fuelType,
           valid_from, lead(valid_from) OVER history AS valid_to, ticks
    FROM runs WINDOW history AS (PARTITION BY deviceId ORDER BY valid_from)
"""
