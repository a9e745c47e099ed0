"""Compare skew joins and proximity joins with nested-loop reference results."""

import random

import pytest
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, VEHICLE
from fleetlake.operators.joins import (
    co_partition,
    join_in_blocks,
    join_salted,
    lookup_join,
)
from fleetlake.operators.proximity import SearchBounds, join_nearby
from fleetlake.plans import incidents, incidents_sql, traffic, traffic_sql
from fleetlake.session import temporary_settings
from fleetlake.tuning import BLOCK_ROWS, BROADCAST_ROWS
from tests.building import at, create_df, make_tick, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    great_circle_km,
    plan_of,
    collect_rows,
)

LEFT = [
    *(("hot", n % 50) for n in range(60)),
    *(("alone", n) for n in range(9)),
    ("rare", 0),
    (None, 0),
    (None, 1),
]
RIGHT_ROWS = [*(("hot", n) for n in range(20)), ("rare", 1), ("unasked", 2), (None, 3)]
MATCHED_ROWS = [
    (key, a, b)
    for key, a in LEFT
    for right_key, b in RIGHT_ROWS
    if key == right_key and key is not None
]
UNMATCHED_ROWS = [(key, a, None) for key, a in LEFT if key in ("alone", None)]


@pytest.fixture
def sides(spark):
    with temporary_settings(
        spark,
        {BLOCK_ROWS.key: "4", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield create_df(spark, LEFT, "key STRING, a INT"), create_df(
            spark, RIGHT_ROWS, "key STRING, b INT"
        )


def test_block_and_salted_joins_return_each_pair_once(sides):
    assert_same_rows(join_in_blocks(*sides, ["key"]), MATCHED_ROWS)
    assert_same_rows(
        join_in_blocks(*sides, ["key"], "left"), MATCHED_ROWS + UNMATCHED_ROWS
    )
    assert_same_rows(join_salted(*sides, ["key"]), MATCHED_ROWS)


def test_all_skewed_keys_are_split_when_over_broadcast_limit(spark, sides):
    with temporary_settings(spark, {BROADCAST_ROWS.key: "1"}):
        joined_df = join_in_blocks(*sides, ["key"], "left")
    assert "Broadcast" not in plan_of(joined_df)
    assert_same_rows(joined_df, MATCHED_ROWS + UNMATCHED_ROWS)
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert {key for key, count in collect_rows(partition_counts_df) if count > 1} == {
        "hot",
        "alone",
    }


def test_hot_key_is_distributed_across_partitions(sides):
    partition_sizes = [
        size
        for _, size in collect_rows(
            join_in_blocks(*sides, ["key"]).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_co_partition_repartitions_only_when_no_key_is_skewed(sides):
    for df, is_skewed in [(sides[0], True), (sides[0].filter("a = 0"), False)]:
        (result_df,) = co_partition([df], ["key"])
        assert ("REPARTITION_BY_COL" in plan_of(result_df.distinct())) != is_skewed
        assert_same_rows(result_df, df)


def test_skewed_key_is_detected_in_high_cardinality_column(spark):
    df = spark.range(500_000).select(
        F.when(F.col("id") % 200 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    assert co_partition([df], ["key"])[0] is df
    assert "REPARTITION_BY_COL" in plan_of(
        co_partition([df.filter("key > 0")], ["key"])[0]
    )


def test_mismatched_join_key_types_are_rejected(sides):
    left_df, right_df = sides
    with pytest.raises(TypeError):
        join_in_blocks(
            left_df, right_df.withColumn("a", F.col("b").cast("long")), ["a"]
        )


@pytest.mark.parametrize(
    ("limit", "is_shuffled"), [(len(RIGHT_ROWS), False), (len(RIGHT_ROWS) - 1, True)]
)
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, sides, limit, is_shuffled
):
    with temporary_settings(spark, {BROADCAST_ROWS.key: str(limit)}):
        joined_df = lookup_join(*sides, ["key"], len(RIGHT_ROWS))
    assert ("SortMergeJoin" in plan_of(joined_df)) == is_shuffled
    assert_same_rows(joined_df, MATCHED_ROWS + UNMATCHED_ROWS)


@pytest.mark.parametrize(
    "reach", [SearchBounds(2.0, 60, 120), SearchBounds(0.7, 0, 30, bucket_scale=2)]
)
def test_proximity_join_finds_all_pairs_including_at_poles_and_antimeridian(
    spark, reach
):
    rng, points = random.Random(1), []
    for lat, lon, spread in [
        (33, -117, 0.03),
        (0, 0, 0.03),
        (-17, 180, 0.03),
        (89.985, 0, 180),
        (-89.9, 180, 15),
    ]:
        for _ in range(80):
            position = (
                min(lat + rng.uniform(-0.02, 0.02), 90),
                (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
            )
            points.append((len(points), 30 * rng.randrange(8), *position))
    expected = [
        (point_id, other_id, km)
        for point_id, offset_s, *position in points
        for other_id, other_offset_s, *other_position in points
        if -reach.before_s <= other_offset_s - offset_s <= reach.after_s
        and (km := great_circle_km(*position, *other_position)) <= reach.radius_km
    ]
    schema = "id INT, timestamp TIMESTAMP, lat DOUBLE, lon DOUBLE"
    df = create_df(
        spark,
        [
            (point_id, at(offset_s), *position)
            for point_id, offset_s, *position in points
        ],
        schema,
    )
    assert_same_rows(
        join_nearby(df, df, reach).select("id", "near_id", "distance_km"), expected
    )


def test_proximity_jobs_find_all_matches_for_stationary_devices(spark, tmp_path):
    rng = random.Random(2)
    bursts = [(f"parked-{n % 6}", rng.randrange(3_600)) for n in range(240)]
    stationary_ticks = [
        make_tick(device, start + rng.randrange(20), 0.0, 0.0)
        for device, start in bursts
        for _ in range(5)
    ]
    reports = [
        make_tick(
            "parked-0",
            37 * n,
            0.0,
            0.0,
            incidentId=str(n),
            type="Fire",
            status="Active",
        )
        for n in range(99)
    ]
    data_dir = write_tables(
        tmp_path, {VEHICLE: stationary_ticks, EMERGENCY: reports}, {}
    )
    for job, sql in [
        (traffic.convoy_pairs, traffic_sql.CONVOY_PAIRS),
        (incidents.vehicles_near_incident, incidents_sql.VEHICLES_NEAR_INCIDENT),
    ]:
        assert assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_nearest_responders_are_exact_inside_and_at_edge_of_dense_cluster(
    spark, tmp_path
):
    rng = random.Random(2)
    clustered_ticks = [
        make_tick(
            f"car-{n % 900}",
            rng.randrange(110),
            round(rng.gauss(33, 0.004), 5),
            round(rng.gauss(-117, 0.004), 5),
        )
        for n in range(1_800)
    ]
    reports = [
        make_tick(
            f"car-{n}",
            100,
            33 + n / 250,
            -117.0,
            incidentId=str(n),
            type="Fire",
            status="Active",
        )
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path, {VEHICLE: clustered_ticks, EMERGENCY: reports}, {}
    )
    assert assert_matches_sql(
        incidents.nearest_responders(spark, data_dir),
        incidents_sql.NEAREST_RESPONDERS,
        data_dir,
    )
