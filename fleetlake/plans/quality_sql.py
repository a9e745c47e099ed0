"""DuckDB reference queries for the audit, repair and maintenance jobs."""

from fleetlake.feeds import FEEDS, NUMBER, TIME, TRAFFIC, VEHICLE, WEATHER, WHOLE, Feed
from fleetlake.plans.shared_sql import (
    TRAFFIC_ROWS,
    VEHICLE_ROWS,
    decoded,
    field,
    union_all_feeds,
    landed,
    seconds,
    filter_valid_ticks,
    with_position,
)


def _reconcile_feed(feed: Feed) -> str:
    match_condition = " AND ".join(
        f"stored.{name} IS NOT DISTINCT FROM sent.{name}" for name in feed.columns
    )
    return f"""
        SELECT '{feed.table}' AS feed, state, sum(copies)::BIGINT AS messages, count(*) AS records
        FROM (SELECT copies,
                     CASE WHEN id IS NULL THEN 'without_id'
                          WHEN EXISTS (FROM {landed(feed)} stored WHERE {match_condition}) THEN 'landed'
                          WHEN id IN (SELECT id FROM {feed.table}) THEN 'different' ELSE 'missing' END AS state
              FROM (SELECT *, count(*) AS copies FROM {decoded(feed)} GROUP BY ALL) sent)
        GROUP BY state"""


TOPIC_RECONCILIATION = f"SELECT * FROM {union_all_feeds(_reconcile_feed)}"


def _field_issues(feed: Feed) -> str:
    type_mismatch_exprs = ", ".join(
        f"CASE WHEN {name} IS NULL AND json_type(body, '$.{name}') <> 'NULL' THEN '{name}' END"
        for name in feed.columns
    )
    return f"""
        WITH objects AS (SELECT *, json_keys(body) AS names FROM {decoded(feed, "body")} WHERE body IS NOT NULL)
        SELECT '{feed.table}' AS feed, field, issue, count(*) AS n
        FROM (SELECT field, 'missing' AS issue FROM objects, unnest({feed.columns}) AS expected(field)
              WHERE NOT list_contains(names, field)
              UNION ALL SELECT field, 'unexpected' FROM objects, unnest(list_distinct(names)) AS given(field)
              WHERE NOT list_contains({feed.columns}, field)
              UNION ALL SELECT unnest([{type_mismatch_exprs}]), 'mistyped' FROM objects)
        WHERE field IS NOT NULL GROUP BY field, issue"""


CONTRACT_AUDIT = f"SELECT * FROM {union_all_feeds(_field_issues)}"

_VALIDATED_MESSAGES = union_all_feeds(lambda feed: f"""
        SELECT '{feed.table}' AS feed, partition_id, msg_offset,
               CASE WHEN body IS NULL THEN 'not_json_object' WHEN coalesce(id, '') = '' THEN 'missing_id'
                    WHEN coalesce(deviceId, '') = '' THEN 'missing_device'
                    WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason,
               octet_length(value) AS value_bytes
        FROM {decoded(feed, "partition_id", "msg_offset", "value", "body")}""")
QUARANTINE = f"SELECT * FROM {_VALIDATED_MESSAGES} WHERE reason IS NOT NULL"

FEED_REPAIR_WEATHER = f"""
    SELECT id, deviceId, lat, lon, timestamp, coalesce(temperature, {field("temperation", NUMBER)}) AS temperature,
           weatherCondition, precipitation, windSpeed, humidity, airQualityIndex
    FROM {with_position(decoded(WEATHER, "body"))}
"""

FEED_REPAIR_TRAFFIC = f"""
    SELECT id, deviceId, {field("cameraId")} AS cameraId, lat, lon, timestamp, snapshot
    FROM {with_position(decoded(TRAFFIC, "body"))}
"""

_EVENT_TIMES = union_all_feeds(lambda feed: f"""
        SELECT '{feed.table}' AS feed, partition_id, msg_offset, timestamp
        FROM {decoded(feed, "partition_id", "msg_offset")}""")
LATE_ARRIVAL_AUDIT = f"""
    WITH lags AS (
        SELECT *, max(timestamp) OVER (PARTITION BY feed, partition_id ORDER BY msg_offset
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest,
               CASE WHEN timestamp IS NOT NULL THEN greatest({seconds("timestamp", "newest")}, 0) END AS lag_s
        FROM {_EVENT_TIMES})
    SELECT feed, partition_id, count(*) AS messages, count(timestamp) AS timed,
           count(*) FILTER (lag_s > 0) AS out_of_order, count(*) FILTER (lag_s > 120) AS late,
           max(lag_s) AS worst_lag_s, max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_offsets
    FROM lags GROUP BY feed, partition_id
"""

RECORD_DEDUP = f"""
    SELECT * EXCLUDE (n), (sum(n) OVER (PARTITION BY id))::BIGINT AS copies,
           count(*) OVER (PARTITION BY id) AS versions
    FROM (SELECT *, count(*) AS n FROM {VEHICLE_ROWS} WHERE id IS NOT NULL GROUP BY ALL)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY timestamp, deviceId, location, speed, direction, make, model, year, fuelType)
"""

_TICKS_BY_FEED = union_all_feeds(
    lambda feed: f"SELECT DISTINCT deviceId, timestamp, '{feed.name}' AS feed FROM {filter_valid_ticks(landed(feed))}"
)
_MISSING_COUNTS = ", ".join(
    f"count(*) FILTER ('{feed.name}' NOT IN feeds) AS missing_{feed.name}"
    for feed in FEEDS
)
TICK_COMPLETENESS = f"""
    SELECT deviceId, timestamp::DATE AS day, count(*) AS ticks,
           count(*) FILTER (len(feeds) = 5) AS complete_ticks, {_MISSING_COUNTS}
    FROM (SELECT deviceId, timestamp, list(feed) AS feeds FROM {_TICKS_BY_FEED} GROUP BY ALL)
    GROUP BY ALL
"""


def _column_profiles(feed: Feed) -> str:
    profile_queries = []
    for column in feed.schema:
        name = column.name
        numeric_expr = name if column.dataType in (NUMBER, WHOLE) else "NULL"
        timestamp_expr = name if column.dataType == TIME else "NULL"
        string_expr = name if numeric_expr == timestamp_expr else "NULL"
        profile_queries.append(
            f"""SELECT '{feed.table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
                   count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
                   min({numeric_expr}::DOUBLE) AS min_number, max({numeric_expr}::DOUBLE) AS max_number,
                   min({timestamp_expr}::TIMESTAMP) AS min_time, max({timestamp_expr}::TIMESTAMP) AS max_time,
                   max(length({string_expr}::VARCHAR)) AS max_length
            FROM {landed(feed)}"""
        )
    return " UNION ALL ".join(profile_queries)


LAKE_COLUMN_PROFILE = f"SELECT * FROM {union_all_feeds(_column_profiles)}"

APPROX_CHATTY_DEVICES = "SELECT * FROM " + union_all_feeds(lambda feed: f"""
        SELECT '{feed.table}' AS table_name, deviceId, count(*) AS estimated_rows,
               (sum(count(*)) OVER ())::BIGINT AS total_rows
        FROM {feed.table} WHERE deviceId IS NOT NULL GROUP BY deviceId
        QUALIFY estimated_rows * 100 >= total_rows""")

LAKE_MERGE_REPLAY = f"""
    WITH winners AS (
        SELECT * EXCLUDE (broker_time, partition_id, msg_offset)
        FROM {decoded(VEHICLE, "broker_time", "partition_id", "msg_offset")} WHERE id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id ORDER BY broker_time DESC, partition_id DESC, msg_offset DESC))
    SELECT *, 'lake' AS origin FROM {VEHICLE_ROWS} ANTI JOIN winners USING (id)
    UNION ALL SELECT *, 'topic' FROM winners
"""

DAILY_ROLLUP_UPSERT = f"""
    WITH all_readings AS (
        SELECT deviceId, timestamp, speed, bool_or(was_landed) AS was_landed
        FROM (SELECT *, true AS was_landed FROM {filter_valid_ticks(VEHICLE_ROWS)}
              UNION ALL SELECT *, false FROM {filter_valid_ticks(decoded(VEHICLE))})
        WHERE speed IS NOT NULL GROUP BY ALL)
    SELECT deviceId, timestamp::DATE AS day, count(*) AS readings, avg(speed) AS mean_speed,
           max(speed) AS top_speed, max(timestamp) AS last_time,
           CASE WHEN bool_and(was_landed) THEN 'unchanged' WHEN bool_or(was_landed) THEN 'updated'
                ELSE 'inserted' END AS change
    FROM all_readings GROUP BY deviceId, day
"""

SNAPSHOT_EXTRACT = f"""
    SELECT id, deviceId, cameraId, location, timestamp, kind, CASE WHEN kind <> 'inline' THEN snapshot END AS snapshot,
           sha256(image) AS image_sha256, octet_length(image) AS image_bytes
    FROM (SELECT *, CASE WHEN coalesce(snapshot, '') = '' THEN 'none'
                         WHEN regexp_matches(snapshot, '^https?://') THEN 'link'
                         WHEN length(snapshot) % 4 = 0 AND snapshot SIMILAR TO '[A-Za-z0-9+/]*=?=?' THEN 'inline'
                         ELSE 'damaged' END AS kind,
                 from_base64(CASE WHEN kind = 'inline' THEN snapshot END) AS image
          FROM {TRAFFIC_ROWS})
"""
