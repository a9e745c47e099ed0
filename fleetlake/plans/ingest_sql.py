"""DuckDB SQL reference queries for the ingest jobs."""

from fleetlake.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER
from fleetlake.plans.shared_sql import (
    VEHICLE_ROWS,
    decoded,
    union_all_feeds,
    with_position,
)

INGEST_ALL_FEEDS = "SELECT * FROM " + union_all_feeds(lambda feed: f"""
        SELECT '{feed.table}' AS feed, count(*) AS rows_landed,
               count(*) FILTER ({" AND ".join(f"{name} IS NULL" for name in feed.columns)}) AS blank_rows,
               count(DISTINCT id) AS distinct_ids, count(DISTINCT deviceId) AS devices,
               min(timestamp) AS first_time, max(timestamp) AS last_time
        FROM {decoded(feed)}""")

INGEST_VEHICLE = f"SELECT * FROM {decoded(VEHICLE)}"
INGEST_GPS = f"SELECT * FROM {decoded(GPS)}"
INGEST_TRAFFIC = f"SELECT * FROM {decoded(TRAFFIC)}"
INGEST_WEATHER = f"SELECT * FROM {decoded(WEATHER)}"
INGEST_EMERGENCY = f"SELECT * FROM {decoded(EMERGENCY)}"
INGEST_BY_DAY = f"SELECT *, timestamp::DATE AS event_date FROM {decoded(VEHICLE)}"

LAKE_REPUBLISH = f"""
    SELECT 'vehicle_data' AS topic, id AS key, id, deviceId,
           strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp_text,
           lat, lon, speed, direction, make, model, year, fuelType
    FROM {with_position(VEHICLE_ROWS)} WHERE id IS NOT NULL
"""
