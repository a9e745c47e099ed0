"""Compare connected components and shortest paths with reference implementations."""

import heapq
import random
from collections import defaultdict
from itertools import pairwise, product

import pytest

from fleetlake.operators.graphs import shortest_path_costs_to, with_connected_components
from fleetlake.session import temporary_settings
from fleetlake.tuning import BROADCAST_ROWS, EDGES_PER_CHUNK
from tests.building import create_df
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.overlapped
@pytest.mark.parametrize("broadcast_rows", ["100", "1000"])
def test_finds_connected_components_spanning_multiple_tasks(spark, broadcast_rows):
    rng = random.Random(3)
    chain = list(pairwise(range(300)))
    star = [(1_000, leaf) for leaf in range(1_001, 1_100)]
    sparse = [
        (rng.randrange(2_000, 2_200), rng.randrange(2_000, 2_200)) for _ in range(120)
    ]
    edges = [*chain, *star, *sparse, (5_000, 5_000), chain[0], chain[0][::-1]]
    rng.shuffle(edges)
    expected_components = {
        node: frozenset([node]) for nodes in [*edges, [-1]] for node in nodes
    }
    for src, dst in edges:
        merged = expected_components[src] | expected_components[dst]
        expected_components |= dict.fromkeys(merged, merged)

    nodes = create_df(spark, [(node,) for node in expected_components], "node BIGINT")
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        BROADCAST_ROWS.key: broadcast_rows,
    }
    with temporary_settings(spark, settings | {EDGES_PER_CHUNK.key: "20"}):
        labels = collect_rows(
            with_connected_components(
                nodes, "node", create_df(spark, edges, "src BIGINT, dst BIGINT")
            )
        )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(expected_components)
    assert all(
        nodes == expected_components[component]
        for component, nodes in nodes_by_component.items()
    )


def test_shortest_path_costs_match_dijkstra_across_tiles(spark):
    rng, target = random.Random(4), (0, 0)
    edges = [
        (y, x, y + dy, x + dx, rng.choice([0.0, 1.0, rng.uniform(1, 9)]))
        for y, x in product(range(-6, 6), repeat=2)
        for dy, dx in [(0, 1), (1, 0), (0, -1), (-1, 0)]
        if rng.random() < 0.7
    ]
    costs, frontier = {}, [(0.0, target)]
    while frontier:
        cost, cell = heapq.heappop(frontier)
        if cell not in costs:
            costs[cell] = cost
            for y, x, *dst, weight in edges:
                if tuple(dst) == cell:
                    heapq.heappush(frontier, (cost + weight, (y, x)))

    edges_df = create_df(
        spark, edges, "cell_y INT, cell_x INT, to_y INT, to_x INT, cost DOUBLE"
    )
    assert 50 < len(costs) < 144
    assert_same_rows(
        shortest_path_costs_to(edges_df, target, tile_cells=6),
        [(*cell, cost) for cell, cost in costs.items()],
    )
