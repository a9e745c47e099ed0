"""Separate the points of a shared device ID into per-vehicle tracks.

Two points with the same ID form a *candidate link* if one tracker could have sent both: they are
between one tick and one trip gap apart, at a plausible driving distance. A track is a chain of links
in which each point has at most one predecessor and one successor, and all report the same model.

Nearly every point has a nearby predecessor one tick earlier. Those links are matched first, so
only the remaining unmatched points need the full search radius.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.feeds import MAX_SPEED_KMH, TRIP_GAP_S
from fleetlake.functions.clock import HOUR_S, seconds_between
from fleetlake.functions.columns import create_literal_df, measured
from fleetlake.operators.graphs import with_connected_components
from fleetlake.operators.points import POINT_COLUMNS, is_plausible_hop, positions
from fleetlake.operators.proximity import SearchBounds, join_nearby
from fleetlake.workspace import materialize, materialize_and_count

SHORTEST_TICK_S, LONGEST_TICK_S = 29, 61

_MAX_LINK_KM = MAX_SPEED_KMH * TRIP_GAP_S / HOUR_S
_SEARCH_BOUNDS = (
    SearchBounds(2.5, before_s=LONGEST_TICK_S),
    SearchBounds(_MAX_LINK_KM, before_s=TRIP_GAP_S),
)
# Each elapsed second adds as much to a link's cost as a distance error of this size.
_TIME_PENALTY_KM_PER_S = 0.01


def vehicle_tracks(vehicle_df: DataFrame) -> DataFrame:
    """Return each point with its minimum ``model`` and a ``track`` ID identifying a single vehicle's drive."""
    points_df = materialize(
        positions(vehicle_df)
        .groupBy(*POINT_COLUMNS)
        .agg(F.min("model").alias("model"), F.max(measured("speed")).alias("speed"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Heads are points with no predecessor yet; tails have no successor yet.
    heads_df = tails_df = materialize(_with_blocking_key(points_df))
    links_df = create_literal_df(
        vehicle_df.sparkSession, [], "node LONG, near_node LONG"
    )
    for bounds in _SEARCH_BOUNDS:
        candidates_df = _score_candidate_links(
            join_nearby(heads_df, tails_df, bounds, same=["deviceId", "lane"])
        )
        links_df = links_df.union(
            _match_greedily(candidates_df.select("node", "near_node", "cost"))
        )
        heads_df = heads_df.join(links_df.select("node"), "node", "left_anti")
        tails_df = tails_df.join(
            links_df.select(F.col("near_node").alias("node")), "node", "left_anti"
        )
    tracks_df = with_connected_components(
        points_df, "node", links_df.toDF("src", "dst")
    )
    return tracks_df.select(*POINT_COLUMNS, "model", F.col("component").alias("track"))


def _score_candidate_links(pairs_df: DataFrame) -> DataFrame:
    """Filter point pairs to plausible links and add a ``cost``, where lower means more likely.

    The cost penalizes distance, elapsed time and deviation from the distance implied by the two speeds.
    """
    elapsed_s = F.abs(seconds_between("near_timestamp", "timestamp"))
    link_km = F.col("distance_km")
    mean_speed = F.coalesce(
        (F.col("speed") + F.col("near_speed")) / 2, "speed", "near_speed", F.lit(0.0)
    )
    cost = (
        link_km / 2
        + F.abs(link_km - mean_speed * elapsed_s / HOUR_S)
        + _TIME_PENALTY_KM_PER_S * elapsed_s
    )
    return pairs_df.filter(
        (elapsed_s >= SHORTEST_TICK_S) & is_plausible_hop(link_km, elapsed_s)
    ).withColumn("cost", cost)


def _with_blocking_key(points_df: DataFrame) -> DataFrame:
    """Hash ``model`` into the blocking key ``lane``, imputing null models from the lowest-cost neighbour."""
    symmetric_bounds = SearchBounds(
        _MAX_LINK_KM, before_s=TRIP_GAP_S, after_s=TRIP_GAP_S
    )
    missing_model_df = points_df.filter(F.isnull("model"))
    known_model_df = points_df.filter(F.isnotnull("model"))
    imputed_df = (
        _score_candidate_links(
            join_nearby(
                missing_model_df, known_model_df, symmetric_bounds, same=["deviceId"]
            )
        )
        .groupBy("node")
        .agg(F.min(F.struct("cost", "near_model")).near_model.alias("lane"))
    )
    blocking_key = F.xxhash64(F.coalesce("model", "lane"))
    return (
        points_df.join(imputed_df, "node", "left")
        .withColumn("lane", blocking_key)
        .drop("model")
    )


def _match_greedily(candidates_df: DataFrame) -> DataFrame:
    """Greedily match ``node`` to ``near_node``. Each pass accepts the links that rank first for both nodes."""
    node_cols = ["node", "near_node"]
    # Break ties by hash; otherwise a parked vehicle's equal-cost links would be matched one per pass.
    rank_window = Window.orderBy("cost", F.xxhash64(*node_cols), *node_cols)
    ranks = {
        f"{node_col}_rank": F.row_number().over(rank_window.partitionBy(node_col))
        for node_col in node_cols
    }
    matches_df = candidates_df.select(node_cols).limit(0)
    candidates_df, remaining_count = materialize_and_count(candidates_df)
    while remaining_count:
        accepted_df = materialize(
            candidates_df.withColumns(ranks)
            .filter(F.greatest(*ranks) == 1)
            .select(node_cols)
        )
        matches_df = matches_df.union(accepted_df)
        for node_col in node_cols:
            candidates_df = candidates_df.join(
                accepted_df.select(node_col), node_col, "left_anti"
            )
        candidates_df, remaining_count = materialize_and_count(candidates_df)
    return matches_df
