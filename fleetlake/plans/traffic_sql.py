"""DuckDB reference queries for the traffic jobs."""

from fleetlake.plans.shared_sql import FRAMES, HOPS, POINTS, POSITIONS, cells, km

TRAFFIC_DENSITY = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start, {cells()}, count(*) AS points,
           count(DISTINCT deviceId) AS vehicles, avg(speed) AS mean_speed, count(snapshot) AS snapshots
    FROM (SELECT deviceId, timestamp, lat, lon, max(speed) AS speed FROM {POSITIONS} GROUP BY ALL)
    LEFT JOIN {FRAMES} USING (deviceId, timestamp)
    GROUP BY ALL
"""

CONGESTION_RANKING = f"""
    WITH speeds AS (
        SELECT {cells()}, hour(timestamp)::INT AS hour_of_day, speed
        FROM (SELECT DISTINCT deviceId, timestamp, lat, lon, speed FROM {POSITIONS} WHERE speed > 0 AND speed <= 250)
    ), free_flow AS (
        SELECT cell_y, cell_x, list_sort(list(speed))[ceil(85 * count(*) / 100)::INT] AS free_flow_kmh
        FROM speeds GROUP BY cell_y, cell_x
    ), hourly AS (
        SELECT cell_y, cell_x, hour_of_day, count(*) AS readings,
               list_sort(list(speed))[ceil(count(*) / 2)::INT] AS median_kmh
        FROM speeds GROUP BY cell_y, cell_x, hour_of_day HAVING count(*) >= 5)
    SELECT hour_of_day,
           (row_number() OVER (PARTITION BY hour_of_day ORDER BY speed_ratio, cell_y, cell_x))::INT AS rank,
           cell_y, cell_x, readings, median_kmh, free_flow_kmh, speed_ratio
    FROM (SELECT *, median_kmh / free_flow_kmh AS speed_ratio FROM hourly JOIN free_flow USING (cell_y, cell_x))
    QUALIFY rank <= 10
"""

CONVOY_PAIRS = f"""
    WITH points AS {POINTS}, meetings AS (
        SELECT a.deviceId AS device_a, b.deviceId AS device_b,
               date_trunc('minute', least(a.timestamp, b.timestamp)) AS met
        FROM (SELECT *, date_trunc('minute', timestamp) + to_minutes(step) AS around
              FROM points, range(-1, 2) AS steps(step)) a
        JOIN points b ON a.around = date_trunc('minute', b.timestamp)
        WHERE a.deviceId < b.deviceId AND abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) <= 30000000
          AND {km("a.lat", "a.lon", "b.lat", "b.lon")} <= 0.5)
    SELECT device_a, device_b, met::DATE AS day, count(DISTINCT met) AS minutes_together,
           min(met) AS first_minute, max(met) AS last_minute
    FROM meetings GROUP BY ALL HAVING minutes_together >= 10
"""

STOP_HOTSPOTS = f"""
    WITH RECURSIVE still AS (
        SELECT *, {cells(0.001)} FROM (SELECT DISTINCT deviceId, timestamp, lat, lon FROM {POSITIONS} WHERE speed = 0)
    ), dense AS (SELECT cell_y, cell_x FROM still GROUP BY ALL HAVING count(*) >= 5),
    reach AS (
        SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM dense
        UNION SELECT reach.cell_y, reach.cell_x, dense.cell_y, dense.cell_x
        FROM reach JOIN dense ON abs(dense.cell_y - y) <= 1 AND abs(dense.cell_x - x) <= 1)
    SELECT anchor.y AS anchor_y, anchor.x AS anchor_x, count(DISTINCT (cell_y, cell_x)) AS cells,
           count(*) AS points, count(DISTINCT deviceId) AS vehicles, avg(lat) AS lat, avg(lon) AS lon
    FROM still JOIN (SELECT cell_y, cell_x, min(struct_pack(y, x)) AS anchor FROM reach GROUP BY ALL)
        USING (cell_y, cell_x)
    GROUP BY anchor_y, anchor_x
"""

_BETWEEN_CENTRES_KM = km(
    *(
        f"({index} + 0.5) * 0.05::DOUBLE"
        for index in ("from_y", "from_x", "cell_y", "cell_x")
    )
)
FASTEST_ROUTES = f"""
    WITH RECURSIVE links AS (
        SELECT from_y, from_x, cell_y, cell_x, {_BETWEEN_CENTRES_KM} / (sum(hop_km) / sum(hop_s)) / 60 AS cost
        FROM (SELECT *, floor(from_lat / 0.05)::INT AS from_y, floor(from_lon / 0.05)::INT AS from_x, {cells()}
              FROM {HOPS} WHERE plausible)
        WHERE from_y <> cell_y OR from_x <> cell_x GROUP BY from_y, from_x, cell_y, cell_x
    ), best(cell_y, cell_x, minutes) USING KEY (cell_y, cell_x) AS (
        SELECT floor(32.7157 / 0.05)::INT, floor(-117.1647 / 0.05)::INT, 0::DOUBLE
        UNION ALL
        SELECT from_y, from_x, min(reached.minutes + cost)
        FROM best reached JOIN links USING (cell_y, cell_x)
        LEFT JOIN recurring.best known ON known.cell_y = from_y AND known.cell_x = from_x
        WHERE known.minutes IS NULL OR reached.minutes + cost < known.minutes
        GROUP BY from_y, from_x)
    SELECT * FROM best
"""
