"""Road network inference from the fleet's GPS tracks.

Straight hops are sampled onto a fine grid. The centroid of the samples in a cell lies on the road's
centre line, because GPS noise averages out across receivers. Cells on the same stretch of road
are merged into a *node*, and an *edge* connects two nodes wherever tracks pass from one to the other.
A node of degree three or more is a *fork*, and nearby forks are clustered into one *junction*.
A *road* is a chain of edges between forks or dead ends.

After the first aggregation, table sizes depend on the size of the map, not the number of input points.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TRIP_GAP_S
from fleetlake.functions.geo import (
    GeoPoint,
    angle_between,
    bearing_deg,
    encode_cell_id,
    grid_cell_columns,
    point_from_columns,
    interpolate_point,
)
from fleetlake.operators.graphs import with_connected_components
from fleetlake.operators.points import POINT_COLUMNS, POINT_ORDER
from fleetlake.operators.sequences import (
    slice_with_overlap,
    slice_window,
    drop_overlap_rows,
)
from fleetlake.workspace import materialize

ROAD_CELL_DEG = 0.0025

# Shorter hops are mostly GPS jitter from a stationary vehicle and give no reliable bearing.
_MIN_HOP_KM = 0.1
# A hop whose course differs from both adjacent hops by more than this has cut a corner.
_MAX_TURN_DEG = 15
_SAMPLES_PER_CELL = 3
# Clustering radii, in cells, for merging cell centroids into a node and forks into a junction.
_NODE_REACH, _JUNCTION_REACH = 0.7, 4


class RoadNetwork(NamedTuple):
    """A road network represented as edge and junction tables.

    Attributes:
        edges: Straight centre line segments from ``start`` to ``end``, with their traversal count
            (``passes``) and ``road`` id. ``from_end`` and ``to_end`` identify the junctions or
            dead ends that the road connects.
        junctions: One row per ``junction``, with ``lat``, ``lon`` and its number of ``forks``.
    """

    edges: DataFrame
    junctions: DataFrame


def infer_network(
    hops: DataFrame, cell_deg: float = ROAD_CELL_DEG, min_share: float = 0.02
) -> RoadNetwork:
    """Infer the road network from the plausible rows of ``hops``, the output of ``with_hops``.

    An edge is dropped as noise if it has under ``min_share`` of the passes of the busiest edge at each endpoint.
    """
    links = materialize(
        _links(
            materialize(
                _aggregate_cell_transitions(_filter_straight_hops(hops), cell_deg)
            ),
            cell_deg,
        )
    )
    edges = _prune_dead_ends(materialize(_prune_weak_links(links, min_share)))
    edges = materialize(edges.withColumn("edge", F.xxhash64("src", "dst")))
    nodes = (
        _add_reverse_edges(edges)
        .groupBy(F.col("src").alias("id"), F.col("start").alias("place"))
        .agg(F.collect_list("edge").alias("edges"), F.sum("passes").alias("weight"))
    )
    degree = F.size("edges")
    forks = materialize(
        _with_junction(nodes.filter(degree >= 3), _JUNCTION_REACH * cell_deg)
    )
    road_ends = forks.select("junction.id", "edges").union(
        nodes.filter(degree == 1).select("id", "edges")
    )
    junctions = forks.groupBy(
        F.col("junction.id").alias("junction"),
        "junction.place.lat",
        "junction.place.lon",
    )
    return RoadNetwork(
        edges=_with_roads(edges, nodes.filter(degree == 2), road_ends),
        junctions=junctions.agg(F.count("*").alias("forks")),
    )


def course_deg() -> Column:
    """Return the bearing of the hop ending at each point, or null if the hop is implausible or too short."""
    return F.when(
        F.col("plausible") & (F.col("hop_km") >= _MIN_HOP_KM),
        bearing_deg(F.col("previous"), point_from_columns()),
    )


def _filter_straight_hops(hops: DataFrame) -> DataFrame:
    """Keep hops whose course is within ``_MAX_TURN_DEG`` of the previous or next hop's."""
    course = F.col("course")
    window = slice_window(POINT_ORDER)
    moving_hops = hops.select(
        *POINT_COLUMNS, "previous", course_deg().alias("course")
    ).filter(course.isNotNull())
    turn_deg = F.least(
        *(
            angle_between(course, offset_fn(course).over(window))
            for offset_fn in (F.lag, F.lead)
        )
    )
    hops_with_turn = slice_with_overlap(moving_hops, TRIP_GAP_S, TRIP_GAP_S).withColumn(
        "turn", turn_deg
    )
    return drop_overlap_rows(hops_with_turn).filter(F.col("turn") <= _MAX_TURN_DEG)


def _cell_id(
    point: GeoPoint | Column, cell_deg: float, dy: int = 0, dx: int = 0
) -> Column:
    y, x = grid_cell_columns(point, cell_deg)
    return encode_cell_id(y + dy, x + dx)


def _neighbour_cell_ids(point: Column, cell_deg: float) -> Column:
    return F.array(
        *(_cell_id(point, cell_deg, dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1))
    )


def _aggregate_cell_transitions(hops: DataFrame, cell_deg: float) -> DataFrame:
    """Sample along the hops; return sample counts (``weight``) and coordinate sums per ``cell`` and ``next_cell``."""
    start = F.col("previous")
    sample_index = F.col("sample")
    sample_count = F.col("samples")
    span_deg = F.greatest(
        F.abs(F.col("lat") - start.lat), F.abs(F.col("lon") - start.lon)
    )
    point, next_point = (
        interpolate_point(
            start, point_from_columns(), (sample_index + offset) / sample_count
        )
        for offset in (0, 1)
    )
    return (
        # Skip hops that cross the antimeridian: interpolating in degrees would go the long way around the earth.
        hops.filter(span_deg < 180)
        .withColumn("samples", F.ceil(span_deg / cell_deg * _SAMPLES_PER_CELL))
        .withColumn("sample", F.explode(F.sequence(F.lit(0), sample_count - 1)))
        .groupBy(
            _cell_id(point, cell_deg).alias("cell"),
            _cell_id(next_point, cell_deg).alias("next_cell"),
        )
        .agg(
            F.count("*").alias("weight"),
            F.sum(point.lat).alias("lat_sum"),
            F.sum(point.lon).alias("lon_sum"),
        )
    )


def _with_heaviest_neighbour(points: DataFrame, radius_deg: float) -> DataFrame:
    """Add ``leader``, the highest-weight point within ``radius_deg``, to rows of ``id``, ``place`` and ``weight``.

    Each map cell contains at most one point, so the number of comparisons per point is bounded.
    """
    point, candidate = F.col("place"), F.col("offer")
    candidates = points.select(
        F.explode(_neighbour_cell_ids(point, radius_deg)).alias("offered_to"),
        F.struct("weight", "id", point).alias("offer"),
    )
    return (
        points.join(candidates, _cell_id(point, radius_deg) == F.col("offered_to"))
        .filter(
            F.hypot(point.lat - candidate.place.lat, point.lon - candidate.place.lon)
            < radius_deg
        )
        .groupBy(points.columns)
        .agg(F.max(candidate).alias("leader"))
    )


def _links(transitions: DataFrame, cell_deg: float) -> DataFrame:
    """Return the node pairs (``src``, ``dst``) connected by tracks, with their coordinates and ``passes``."""
    sums = {name: F.sum(name) for name in ("weight", "lat_sum", "lon_sum")}
    centroid = F.struct(
        *(
            (sums[f"{axis}_sum"] / sums["weight"]).alias(axis)
            for axis in GeoPoint._fields
        )
    ).alias("place")
    cells = transitions.groupBy(F.col("cell").alias("id")).agg(
        centroid, *(total.alias(name) for name, total in sums.items())
    )
    cells = materialize(
        _with_heaviest_neighbour(cells, _NODE_REACH * cell_deg).withColumn(
            "node", F.col("leader.id")
        )
    )
    node_centroids = cells.groupBy("node").agg(centroid)
    cell_to_node = cells.select("id", "node")
    return (
        transitions.join(cell_to_node.toDF("cell", "node"), "cell")
        .join(cell_to_node.toDF("next_cell", "next_node"), "next_cell")
        .filter(F.col("node") != F.col("next_node"))
        .groupBy(
            F.least("node", "next_node").alias("src"),
            F.greatest("node", "next_node").alias("dst"),
        )
        .agg(F.sum("weight").alias("passes"))
        .join(node_centroids.toDF("src", "start"), "src")
        .join(node_centroids.toDF("dst", "end"), "dst")
    )


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    swapped_cols = {
        "src": F.col("dst"),
        "dst": F.col("src"),
        "start": F.col("end"),
        "end": F.col("start"),
    }
    return edges.unionByName(edges.withColumns(swapped_cols))


def _prune_weak_links(links: DataFrame, min_share: float) -> DataFrame:
    """Drop low-traffic links and the lowest-weight link of every triangle.

    A node links only to nodes in the surrounding cells, so the collected adjacency lists stay small.
    """
    weight = F.struct(
        "passes",
        F.least("src", "dst").alias("low"),
        F.greatest("src", "dst").alias("high"),
    )
    adjacency = (
        _add_reverse_edges(links)
        .groupBy("src")
        .agg(F.collect_list(F.struct("dst", weight.alias("strength"))), F.max("passes"))
    )

    def get_stronger_neighbours(endpoint: str) -> Column:
        return F.filter(f"{endpoint}_links", lambda link: link.strength > weight).dst

    return (
        links.join(adjacency.toDF("src", "src_links", "src_passes"), "src")
        .join(adjacency.toDF("dst", "dst_links", "dst_passes"), "dst")
        .filter(
            ~F.arrays_overlap(
                get_stronger_neighbours("src"), get_stronger_neighbours("dst")
            )
        )
        .filter(F.col("passes") >= min_share * F.least("src_passes", "dst_passes"))
        .select(links.columns)
    )


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop single-edge dead ends, which are caused by outlier points beside a road."""
    degrees = _add_reverse_edges(edges).groupBy("src").count()
    is_spur = (F.least("src_degree", "dst_degree") == 1) & (
        F.greatest("src_degree", "dst_degree") > 2
    )
    with_degrees = edges.join(degrees.toDF("src", "src_degree"), "src").join(
        degrees.toDF("dst", "dst_degree"), "dst"
    )
    return with_degrees.filter(~is_spur).select(edges.columns)


def _with_junction(forks: DataFrame, radius_deg: float) -> DataFrame:
    """Add each fork's ``junction`` by following ``leader`` twice, so outlying forks join the central cluster."""
    clustered = _with_heaviest_neighbour(forks, radius_deg)
    junction_lookup = clustered.select(
        F.col("id").alias("leader_id"), F.col("leader").alias("junction")
    )
    return clustered.join(
        junction_lookup, F.col("leader.id") == F.col("leader_id")
    ).select(*forks.columns, "junction")


def _with_roads(
    edges: DataFrame, interior_nodes: DataFrame, road_ends: DataFrame
) -> DataFrame:
    """Group edges connected through ``interior_nodes`` into roads, and add each road's two endpoint ids."""
    adjacent_edges = interior_nodes.select(
        F.col("edges")[0].alias("src"), F.col("edges")[1].alias("dst")
    )
    road_edges = with_connected_components(
        edges, "edge", adjacent_edges
    ).withColumnRenamed("component", "road")
    endpoints = (
        road_edges.join(road_ends.withColumn("edge", F.explode("edges")), "edge")
        .groupBy("road")
        .agg(F.min("id").alias("from_end"), F.max("id").alias("to_end"))
    )
    # An isolated loop has no endpoints, so fall back to its road id.
    return road_edges.join(endpoints, "road", "left").select(
        "road",
        *(F.coalesce(end, "road").alias(end) for end in ("from_end", "to_end")),
        "start",
        "end",
        "passes",
    )
