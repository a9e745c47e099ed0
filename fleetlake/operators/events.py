"""Cluster incident reports that describe the same real-world event.

Two reports are linked if they share an ``incidentId``, or have the same type and are close in space
and time. A large event has many mutually linked reports, so enumerating all pairs is avoided.
Reports are first grouped into micro-clusters (the ``clump`` column) small enough that all members
are guaranteed to be linked. One linked pair is then enough to connect two micro-clusters, and each
micro-cluster has a bounded number of neighbours.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import period_index, seconds_between
from fleetlake.functions.geo import cartesian_km, chord_km, point_from_columns
from fleetlake.operators.graphs import with_connected_components
from fleetlake.operators.incidents import reports
from fleetlake.operators.joins import join_in_blocks, lookup_join
from fleetlake.operators.proximity import SearchBounds, join_nearby
from fleetlake.workspace import materialize, materialize_and_count

_AXES = ("x", "y", "z")


def incident_clusters(
    emergency_df: DataFrame, radius_km: float = 0.5, within_s: int = 300
) -> DataFrame:
    """Return one row per event, where an event is a connected component of linked reports."""
    # A micro-cluster covers one report type, one time period and one cube whose diagonal is the radius.
    side_km = chord_km(radius_km) / math.sqrt(3) * (1 - 1e-9)
    cube_indices = [F.floor(F.col(axis) / side_km) for axis in _AXES]
    reports_df = materialize(
        reports(emergency_df)
        .drop("location")
        .withColumns(cartesian_km(point_from_columns()))
        .withColumn(
            "clump",
            F.concat_ws(
                "/", "type", period_index("timestamp", within_s), *cube_indices
            ),
        )
    )
    edges_df = _edges_by_incident_id(reports_df).unionByName(
        _edges_by_proximity(reports_df, radius_km, within_s)
    )
    return (
        with_connected_components(reports_df, "clump", edges_df)
        .groupBy("component")
        .agg(
            F.min("incidentId").alias("event_id"),
            F.count("*").alias("reports"),
            F.count_distinct("deviceId").alias("devices"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
        )
        .drop("component")
    )


def _edges_by_incident_id(reports_df: DataFrame) -> DataFrame:
    """Build edges from each micro-cluster sharing an ``incidentId`` to the one with the minimum key."""
    memberships_df = reports_df.select("incidentId", F.col("clump").alias("src"))
    key_ranges_df = memberships_df.groupBy("incidentId").agg(
        F.min("src").alias("dst"), F.max("src").alias("greatest")
    )
    shared_ids_df, shared_id_count = materialize_and_count(
        key_ranges_df.filter(F.col("dst") != F.col("greatest")).drop("greatest")
    )
    return (
        lookup_join(memberships_df, shared_ids_df, ["incidentId"], shared_id_count)
        .select("src", "dst")
        .dropna()
    )


def _edges_by_proximity(
    reports_df: DataFrame, radius_km: float, within_s: int
) -> DataFrame:
    """Build edges between micro-clusters of the same type that have at least one pair of nearby reports."""

    def boxes_within_range(
        low: Column, high: Column, other_low: Column, other_high: Column
    ) -> Column:
        """Check whether two bounding boxes, given by their corners, are within the distance and time limits."""
        dx, dy, dz = (
            F.greatest(
                low[axis] - other_high[axis], other_low[axis] - high[axis], F.lit(0.0)
            )
            for axis in _AXES
        )
        gap_s = F.greatest(
            seconds_between(other_high.timestamp, low.timestamp),
            seconds_between(high.timestamp, other_low.timestamp),
        )
        return (dx * dx + dy * dy + dz * dz <= chord_km(radius_km) ** 2) & (
            gap_s <= within_s
        )

    def points_within_range(point: Column, other: Column) -> Column:
        return boxes_within_range(point, point, other, other)

    coordinates = ("timestamp", *_AXES)
    point = F.struct(*coordinates)
    clusters_df = reports_df.groupBy("type", "clump").agg(
        F.struct(*(F.min(name).alias(name) for name in coordinates)).alias("low"),
        F.struct(*(F.max(name).alias(name) for name in coordinates)).alias("high"),
        F.min(point).alias("earliest"),
        F.max(point).alias("latest"),
        F.min(F.struct("timestamp", "lat", "lon")).alias("anchor"),
    )
    clusters_df = clusters_df.select("*", "anchor.*").drop("anchor")
    # Widen the search bounds: a report can be up to one radius and one period from its micro-cluster's anchor.
    neighbours_df, neighbour_count = materialize_and_count(
        join_nearby(
            clusters_df,
            clusters_df,
            SearchBounds(3 * radius_km, after_s=2 * within_s, bucket_scale=2),
            same=["type"],
        )
        .filter(F.col("clump") != F.col("near_clump"))
        .filter(
            boxes_within_range(*map(F.col, ["low", "high", "near_low", "near_high"]))
        )
        .select(
            F.col("clump").alias("src"),
            F.col("near_clump").alias("dst"),
            points_within_range(F.col("latest"), F.col("near_earliest")).alias(
                "certain"
            ),
            "near_low",
            "near_high",
        )
    )
    # If the latest/earliest pair is not linked, compare the reports near the other micro-cluster's bounding box.
    points_df = reports_df.select("clump", point.alias("spot")).distinct()
    src_point = F.col("spot")
    dst_point = F.col("other")
    candidates_df = (
        lookup_join(
            points_df.toDF("src", "spot"),
            neighbours_df.filter(~F.col("certain")),
            ["src"],
            neighbour_count,
        )
        .filter(
            boxes_within_range(
                src_point, src_point, F.col("near_low"), F.col("near_high")
            )
        )
        .select("src", "dst", "spot")
    )
    verified_df = join_in_blocks(
        candidates_df, points_df.toDF("dst", "other"), ["dst"]
    ).filter(points_within_range(src_point, dst_point))
    return (
        neighbours_df.filter("certain")
        .select("src", "dst")
        .union(verified_df.select("src", "dst").distinct())
    )
