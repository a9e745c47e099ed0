"""Tests for road network inference and map matching on a small synthetic town with ground-truth roads."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from fleetlake.feeds import VEHICLE
from fleetlake.functions.geo import KM_PER_DEG
from fleetlake.operators.matching import snap_trips
from fleetlake.operators.points import points, with_hops
from fleetlake.operators.viterbi import JUMP_PENALTY_KM, TURN_PENALTY_KM, cheapest_way
from fleetlake.plans.setups import Setup
from fleetlake.plans.traffic import road_network_inference, road_speeds
from tests.building import create_df, plain, records, make_tick, write_tables
from tests.comparing import collect_dicts, collect_rows

# Two roads cross at the centre, and a third branches off to the east of it. The town lies on the
# equator, where degrees of latitude and longitude are equally long.
CENTRE = (0.0003, 10.0007)
BRANCH = (0.0103, 10.0507)
WEST = (-0.0097, 9.9507)
EAST = (0.0203, 10.1007)
NORTH = (0.06, 9.99)
SOUTH = (-0.0594, 10.0114)
HILL = (0.07, 10.06)
STREETS = [(WEST, EAST), (NORTH, SOUTH), (BRANCH, HILL)]
ROUTES = [
    [WEST, EAST],
    [NORTH, SOUTH],
    [HILL, BRANCH, EAST],
    [SOUTH, CENTRE, BRANCH, HILL],
    [WEST, CENTRE, NORTH],
]
SPEED_KMH, NOISE_DEG = 48, 0.0002


def _distance_to_nearest_street_km(lat: float, lon: float) -> float:
    distances = []
    for start, end in map(np.array, STREETS):
        fraction = np.clip(
            np.dot((lat, lon) - start, end - start) / np.dot(end - start, end - start),
            0,
            1,
        )
        distances.append(math.dist((lat, lon), start + fraction * (end - start)))
    return KM_PER_DEG * min(distances)


def _generate_route_ticks(
    rng: random.Random, device: str, route: list[tuple]
) -> list[dict]:
    cumulative_distances = np.cumsum([0, *(math.dist(*leg) for leg in pairwise(route))])
    step_deg = SPEED_KMH / 120 / KM_PER_DEG
    return [
        make_tick(
            device,
            30 * n,
            *(
                np.interp(distance, cumulative_distances, coords)
                + rng.gauss(0, NOISE_DEG)
                for coords in zip(*route)
            ),
        )
        for n, distance in enumerate(
            np.arange(rng.uniform(0, step_deg), cumulative_distances[-1], step_deg)
        )
    ]


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    rng = random.Random(7)
    town_dir = tmp_path_factory.mktemp("town")
    rows = [
        row
        for n in range(150)
        for row in _generate_route_ticks(
            rng, f"car-{n}", ROUTES[n % 5][:: rng.choice([1, -1])]
        )
    ]
    dirty_rows = [
        rows[0],
        make_tick("car-0", 45, 0.4, 10.4),
        make_tick("car-1", 45),
        make_tick(None, 0, *CENTRE),
        {},
    ]
    return (
        write_tables(town_dir, {VEHICLE: rows + dirty_rows}, {}),
        Setup(str(town_dir / "lake")),
        len(rows),
    )


@pytest.fixture(scope="module")
def snapped(spark, town):
    return collect_dicts(road_network_inference(spark, *town[:2]))


def test_infers_junctions_and_centre_lines(spark, town, snapped):
    lake = town[1].lake(spark)
    junctions = sorted(
        collect_rows(lake.table("road_junctions").read().select("lat", "lon"))
    )
    assert len(junctions) == 2
    assert all(
        KM_PER_DEG * math.dist(*pair) < 0.3 for pair in zip(junctions, [CENTRE, BRANCH])
    )

    edges = collect_rows(lake.table("road_edges").read().select("start.*", "end.*"))
    assert (
        np.median([_distance_to_nearest_street_km(*edge[:2]) for edge in edges]) < 0.01
    )
    true_length = sum(math.dist(*street) for street in STREETS)
    assert sum(math.dist(edge[:2], edge[2:]) for edge in edges) == pytest.approx(
        true_length, rel=0.05
    )


def test_snapping_preserves_all_points_and_reduces_noise(town, snapped):
    matched = [row for row in snapped if row["road"] is not None]
    assert len(snapped) == town[2] + 1 and len(matched) > 0.99 * town[2]
    assert [row["road"] for row in snapped if row["lat"] == 0.4] == [None]
    assert {row["trip_start"] for row in snapped} == {plain(0)}
    raw_error_km = np.mean(
        [_distance_to_nearest_street_km(row["lat"], row["lon"]) for row in matched]
    )
    assert (
        np.mean(
            [
                _distance_to_nearest_street_km(row["road_lat"], row["road_lon"])
                for row in matched
            ]
        )
        < raw_error_km / 2
    )


def test_road_speeds_reuse_stored_road_network(spark, town, snapped):
    profiles = collect_dicts(road_speeds(spark, *town[:2]))
    assert len(list(town[1].lake(spark).table("road_edges").complete_paths())) == 1
    assert len(profiles) >= 6
    for profile in profiles:
        hops = [
            row for row in snapped if row["road"] == profile["road"] and row["hop_s"]
        ]
        assert profile["vehicles"] == len({hop["deviceId"] for hop in hops})
        assert profile["driven_km"] == pytest.approx(sum(hop["hop_km"] for hop in hops))
        assert profile["speed_kmh"] == pytest.approx(SPEED_KMH, rel=0.15)


def test_trip_does_not_snap_to_closer_disconnected_road(spark):
    point_type = "STRUCT<lat: DOUBLE, lon: DOUBLE>"
    parallel_roads = [
        (1, 10, 11, (0.0, 0.0), (0.0, 0.03)),
        (2, 20, 21, (0.0008, 0.0), (0.0008, 0.03)),
    ]
    edges_df = create_df(
        spark,
        parallel_roads,
        f"road BIGINT, from_end BIGINT, to_end BIGINT, start {point_type}, end {point_type}",
    )
    drifting_ticks = [
        make_tick("car", 30 * n, 0.0007 if n == 3 else 0.0001, n / 300)
        for n in range(7)
    ]
    hops_df = with_hops(
        points(
            records(
                spark, VEHICLE, [*drifting_ticks, make_tick("parked", 0, 0.0007, 0.01)]
            )
        )
    )
    assert set(
        collect_rows(snap_trips(hops_df, edges_df).select("deviceId", "road"))
    ) == {("car", 1), ("parked", 2)}


@pytest.mark.overlapped
@pytest.mark.parametrize("piece_points", [1, 7, 512, 5_000])
def test_long_trip_matching_is_independent_of_chunk_size(spark, piece_points):
    point_type = "STRUCT<lat: DOUBLE, lon: DOUBLE>"
    parallel_roads = [
        (1, 10, 11, (0.0, 0.0), (0.0, 0.03)),
        (2, 20, 21, (0.0008, 0.0), (0.0008, 0.03)),
    ]
    edges_df = create_df(
        spark,
        parallel_roads,
        f"road BIGINT, from_end BIGINT, to_end BIGINT, start {point_type}, end {point_type}",
    )
    # Points are marginally closer to road 1. The only evidence that a trip took road 2 is its first or last point.
    rows = [
        make_tick(
            device,
            30 * n,
            0.0008 if n == decisive_index else 0.0003999,
            0.005 + n / 100_000,
        )
        for device, decisive_index in {
            "starts": 0,
            "ends": 1_999,
            "never": None,
        }.items()
        for n in range(2_000)
    ]
    rows += [make_tick("starts", 90_000 + 30 * n, 0.0003999, 0.005) for n in range(600)]
    snapped_df = snap_trips(
        with_hops(points(records(spark, VEHICLE, rows))),
        edges_df,
        piece_points=piece_points,
    )
    counts = set(collect_rows(snapped_df.groupBy("deviceId", "road").count()))
    assert counts == {
        ("starts", 2, 2_000),
        ("starts", 1, 600),
        ("ends", 2, 2_000),
        ("never", 1, 2_000),
    }


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_path_matches_brute_force_minimum(seed):
    rng = random.Random(seed)
    road_endpoints = {1: (10, 11), 2: (11, 12), 3: (12, 13), 4: (20, 21)}
    candidates_by_point = [
        [
            (
                position,
                follows_previous,
                rng.uniform(0, 0.3),
                road,
                *road_endpoints[road],
            )
            for road in rng.sample(list(road_endpoints), num_candidates)
        ]
        for position, follows_previous, num_candidates in (
            (n, rng.random() < 0.8, rng.randint(1, 3)) for n in range(7)
        )
    ]

    def compute_path_cost(path: tuple) -> float:
        road_changes = [
            (previous, current)
            for previous, current in pairwise(path)
            if current[1] and previous[3] != current[3]
        ]
        transition_cost = sum(
            TURN_PENALTY_KM if set(previous[4:]) & set(current[4:]) else JUMP_PENALTY_KM
            for previous, current in road_changes
        )
        return transition_cost + sum(candidate[2] for candidate in path)

    repeated_candidates = [
        candidate for candidates in candidates_by_point for candidate in candidates
    ] * 2
    selected_indices = cheapest_way(
        np.array([0, len(repeated_candidates) // 2, len(repeated_candidates)]),
        *map(np.array, zip(*repeated_candidates)),
    )
    assert (
        tuple(repeated_candidates[index] for index in selected_indices)
        == min(product(*candidates_by_point), key=compute_path_cost) * 2
    )
