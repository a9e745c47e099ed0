"""DuckDB reference queries for the catalog, export and warehouse jobs."""

from fleetlake.feeds import VEHICLE, WEATHER
from fleetlake.plans.shared_sql import (
    EMERGENCY_ROWS,
    IS_INCIDENT,
    VEHICLE_ROWS,
    decoded,
    union_all_feeds,
    landed,
    max_speed_per_tick,
)

CATALOG_REGISTER = "SELECT * FROM " + union_all_feeds(lambda feed: f"""
        SELECT '{feed.table}' AS table_name, (row_number() OVER ())::INT AS ordinal, column_name,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                                WHEN 'INTEGER' THEN 'int' ELSE 'timestamp' END AS data_type,
               (SELECT count(*) FROM {feed.table}) AS table_rows
        FROM (DESCRIBE {feed.table})""")

LAKE_SQL = "SELECT * FROM " + union_all_feeds(lambda feed: f"""
        SELECT '{feed.table}' AS table_name, timestamp::DATE AS day, count(*) AS row_count,
               count(DISTINCT id) AS records, count(DISTINCT deviceId) AS devices
        FROM {landed(feed)} GROUP BY day""")

TOPICS_TO_REPORT = f"""
    SELECT timestamp::DATE AS day, weatherCondition, count(*) AS ticks,
           count(DISTINCT deviceId) AS vehicles, avg(speed) AS mean_speed
    FROM {max_speed_per_tick(decoded(VEHICLE))}
    JOIN (SELECT DISTINCT deviceId, timestamp, weatherCondition FROM {decoded(WEATHER)})
        USING (deviceId, timestamp)
    GROUP BY ALL
"""

RESULT_EXPORT = f"SELECT * FROM {EMERGENCY_ROWS} WHERE {IS_INCIDENT}"

WAREHOUSE_LOAD = f"SELECT * FROM {VEHICLE_ROWS}"
