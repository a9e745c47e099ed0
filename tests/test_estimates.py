"""Compare percentiles, sketches and route similarity search with exact results."""

import math
import random
from collections import defaultdict

import pytest

from fleetlake.feeds import VEHICLE
from fleetlake.operators.footprints import find_similar_devices
from fleetlake.operators.quantiles import percentile, upper_median, get_values_at_ranks
from fleetlake.operators.sketches import find_heavy_hitter_devices
from fleetlake.plans import live, quality, traffic
from fleetlake.plans import shared_sql as sql
from fleetlake.sources.tables import landed
from tests.building import create_df, make_tick, write_tables
from tests.comparing import query_duckdb, assert_same_rows, collect_rows


@pytest.fixture(params=["large_sample", "awkward"])
def data_dir(data_dirs, request):
    return data_dirs[request.param]


def assert_within_rank_error(
    estimates: dict[float, float], values: list[float], slack: float
) -> None:
    sorted_values, size = sorted(values), len(values)
    for quantile, estimate in estimates.items():
        min_rank = max(math.floor((quantile - slack) * size), 1)
        max_rank = min(math.ceil((quantile + slack) * size) + 1, size)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_exact_percentiles_handle_values_of_any_magnitude(spark):
    rng = random.Random(6)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-3, 12) for _ in range(500)
        ],
        "ties": [float(rng.randrange(3)) for _ in range(20)],
        "single": [7.0],
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key STRING, x DOUBLE",
    )
    expected = [
        (
            key,
            len(values),
            sorted(values)[math.ceil(len(values) * 85 / 100) - 1],
            sorted(values)[len(values) // 2],
        )
        for key, values in groups.items()
    ]
    assert_same_rows(
        get_values_at_ranks(
            df, ["key"], "x", {"p85": percentile(85), "middle": upper_median}
        ),
        expected,
    )


def test_speed_percentiles_are_within_rank_error(spark, data_dir):
    reference_sql = f"""
        SELECT {sql.cells()}, hour(timestamp), list(speed) FROM {sql.filter_valid_locations(sql.VEHICLE_ROWS)}
        WHERE timestamp IS NOT NULL AND speed > 0 AND speed <= 250 GROUP BY ALL"""
    speeds = {
        tuple(group): values for *group, values in query_duckdb(reference_sql, data_dir)
    }
    actual = collect_rows(traffic.approx_speed_percentiles(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in actual],
        [(*group, len(values)) for group, values in speeds.items()],
    )
    for row in actual:
        assert_within_rank_error(
            dict(zip([0.5, 0.85, 0.95], row[4:])), speeds[row[:3]], slack=0.002
        )


def test_delivery_lag_percentiles_are_within_rank_error(spark, data_dir):
    reference_sql = sql.union_all_feeds(
        lambda feed: f"""
            SELECT '{feed.table}', {sql.utc("broker_time")}::DATE, list({sql.seconds("timestamp", "broker_time")})
            FROM {sql.decoded(feed, "broker_time")} WHERE timestamp IS NOT NULL GROUP BY ALL"""
    )
    delays = {
        (feed, day): values
        for feed, day, values in query_duckdb(reference_sql, data_dir)
    }
    actual = collect_rows(quality.approx_delivery_lag(spark, data_dir))
    expected_counts = [
        (*group, len(values), sum(value > 120 for value in values))
        for group, values in delays.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected_counts)
    for row in actual:
        assert_within_rank_error(
            dict(zip([0.5, 0.95, 0.99], row[4:])), delays[row[:2]], slack=0.002
        )


def _assert_active_vehicles_within_tolerance(spark, data_dir: str) -> None:
    reference_sql = f"""
        SELECT day, cell_y, cell_x, count(DISTINCT deviceId)
        FROM (SELECT deviceId, timestamp::DATE AS day, {sql.cells()} FROM {sql.POINTS})
        GROUP BY GROUPING SETS ((day, cell_y, cell_x), (day), (cell_y, cell_x), ())"""
    expected = {
        tuple(group): vehicle_count
        for *group, vehicle_count in query_duckdb(reference_sql, data_dir)
    }
    actual = collect_rows(traffic.approx_active_vehicles(spark, data_dir))
    scopes = {
        (True, True): "cell_day",
        (True, False): "day",
        (False, True): "cell",
        (False, False): "all",
    }
    assert len(actual) == len(expected)
    for scope, day, y, x, vehicle_count in actual:
        assert scope == scopes[day is not None, y is not None]
        assert vehicle_count == pytest.approx(expected[day, y, x], rel=0.05)


def test_active_vehicle_counts_are_within_tolerance_for_all_grouping_sets(
    spark, data_dir
):
    _assert_active_vehicles_within_tolerance(spark, data_dir)


def test_active_vehicle_counts_are_within_tolerance_at_high_cardinality(
    spark, tmp_path
):
    ticks = [
        make_tick(f"car-{n % 30_011}", n * 3, 33 + n % 3 / 10, -117.0)
        for n in range(70_000)
    ]
    _assert_active_vehicles_within_tolerance(
        spark, write_tables(tmp_path, {VEHICLE: ticks}, {})
    )


def test_streaming_density_is_exact_except_for_vehicle_counts(spark, data_dir):
    reference_sql = f"""
        WITH used AS (SELECT * FROM {sql.filter_valid_locations(sql.filter_valid_ticks(sql.decoded(VEHICLE)))})
        SELECT time_bucket(INTERVAL 5 MINUTE, timestamp) - back * INTERVAL 5 MINUTE AS window_start, {sql.cells()},
               count(*), avg(speed), count(DISTINCT deviceId)
        FROM (SELECT *, unnest([0, 1, 2]) AS back FROM used)
        WHERE window_start + INTERVAL 17 MINUTE <= (SELECT max(timestamp) FROM used) GROUP BY ALL"""
    actual = sorted(collect_rows(live.traffic_density_stream(spark, data_dir)))
    expected = sorted(query_duckdb(reference_sql, data_dir))
    assert_same_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.05
    )


@pytest.mark.parametrize("heavy_first", [True, False])
def test_heavy_hitter_is_detected_regardless_of_row_order(spark, heavy_first):
    heavy_rows = [("",)] * 100
    other_rows = [(f"car-{n}",) for n in range(9_900)] + [(None,)] * 500
    ids_df = create_df(
        spark,
        heavy_rows + other_rows if heavy_first else other_rows + heavy_rows,
        "deviceId STRING",
    )
    assert collect_rows(find_heavy_hitter_devices({"gps_data": ids_df})) == [
        ("gps_data", "", 100, 10_000)
    ]


def _assert_partners_near_optimal(actual: list[tuple], data_dir: str) -> None:
    cells_by_device = defaultdict(set)
    for device, *cell in query_duckdb(
        f"SELECT deviceId, {sql.cells(0.01)} FROM {sql.POINTS}", data_dir
    ):
        cells_by_device[device].add(tuple(cell))
    footprints = {
        device: cells for device, cells in cells_by_device.items() if len(cells) >= 5
    }

    def jaccard_similarity(left: str, right: str) -> float:
        return len(footprints[left] & footprints[right]) / len(
            footprints[left] | footprints[right]
        )

    for device, cell_count, partner, score in actual:
        assert cell_count == len(footprints[device]) and partner != device
        assert (
            score == pytest.approx(jaccard_similarity(device, partner)) and score >= 0.5
        )
    actual_scores = {device: score for device, _, _, score in actual}
    best_scores = {
        device: max(
            jaccard_similarity(device, other) for other in footprints if other != device
        )
        for device in footprints
    }
    is_near_optimal = [
        actual_scores.get(device, 0) >= score - 0.1
        for device, score in best_scores.items()
        if score >= 0.6
    ]
    assert (
        len(actual_scores) == len(actual)
        and sum(is_near_optimal) >= 0.95 * len(is_near_optimal) > 0
    )


def test_similar_route_matches_are_near_optimal(spark, data_dir):
    _assert_partners_near_optimal(
        collect_rows(traffic.similar_route_devices(spark, data_dir)), data_dir
    )


def test_identical_routes_are_matched_among_many_overlapping_routes(spark, tmp_path):
    def build_route(pair_index: int) -> list[tuple[float, float]]:
        unique_points = [
            (34.005 + pair_index / 100, -117.005 + n / 100) for n in range(4)
        ]
        return [(33.005 + n / 100, -117.005) for n in range(30)] + unique_points

    rows = [
        make_tick(f"car-{n}", 0, *position)
        for n in range(300)
        for position in build_route(n // 2)
    ]
    data_dir = write_tables(tmp_path, {VEHICLE: rows}, {})
    _assert_partners_near_optimal(
        collect_rows(find_similar_devices(landed(spark, data_dir, VEHICLE))), data_dir
    )
