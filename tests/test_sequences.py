"""Tests comparing time-sliced sequence operators with plain Python loops over each device's rows."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.sequences import (
    Measure,
    aggregate_runs,
    sessions,
    partition_by_time_slice,
    with_neighbours,
    with_running_aggregates,
)
from fleetlake.session import temporary_settings
from fleetlake.tuning import SLICE_SECONDS
from tests.building import at, create_df, plain
from tests.comparing import assert_same_rows, collect_rows

SCHEMA = "deviceId STRING, timestamp TIMESTAMP, value INT"


def _generate_series(num_ticks: int) -> list[tuple[int, int | None]]:
    rng = random.Random(num_ticks)
    seconds = accumulate(rng.choices([1, 30, 30, 60, 61, 5_000], k=num_ticks))
    return [(second, rng.choice([1, 1, 1, 2, None])) for second in seconds]


SERIES = {
    "busy": _generate_series(400),
    "": _generate_series(40),
    "lone": _generate_series(1),
}


@pytest.fixture(params=[45, 900])
def rows(spark, request):
    ticks = [
        (device, at(second), value)
        for device, series in SERIES.items()
        for second, value in series
    ]
    random.Random(0).shuffle(ticks)
    with temporary_settings(spark, {SLICE_SECONDS.key: str(request.param)}):
        yield create_df(spark, ticks, SCHEMA)


def test_neighbours_are_found_across_any_gap(rows):
    expected = []
    for device, series in SERIES.items():
        timestamps = [None, *(plain(second) for second, _ in series), None]
        expected += [
            (device, n, *timestamps[n - 1 : n + 2]) for n in range(1, len(series) + 1)
        ]
    columns = [
        "deviceId",
        "position",
        "previous.timestamp",
        "timestamp",
        "following.timestamp",
    ]
    assert_same_rows(with_neighbours(rows).select(columns), expected)


def test_running_aggregates_ignore_nulls(rows):
    expected = []
    for device, series in SERIES.items():
        for count, (second, _) in enumerate(series, start=1):
            values = [value for _, value in series[:count] if value is not None]
            expected.append(
                (
                    device,
                    plain(second),
                    sum(values) if values else None,
                    max(values, default=None),
                )
            )
    measures = {
        "total": Measure(F.sum, F.col("value")),
        "peak": Measure(F.max, F.col("value")),
    }
    assert_same_rows(
        with_running_aggregates(rows, measures).select(
            "deviceId", "timestamp", *measures
        ),
        expected,
    )


def test_runs_are_maximal(rows):
    expected = []
    for device, series in SERIES.items():
        for _, run in groupby(series, key=lambda tick: tick[1]):
            seconds = [second for second, _ in run]
            expected.append(
                (device, plain(seconds[0]), plain(seconds[-1]), len(seconds))
            )
    runs_df = aggregate_runs(
        rows, lambda previous, current: ~previous.value.eqNullSafe(current.value)
    )
    assert_same_rows(
        runs_df.select("deviceId", "first.timestamp", "last.timestamp", "size"),
        expected,
    )


def test_gap_equal_to_threshold_does_not_split_session(rows):
    expected = []
    for device, series in SERIES.items():
        seconds = [second for second, _ in series]
        boundaries = [
            0,
            *(n for n in range(1, len(seconds)) if seconds[n] - seconds[n - 1] > 60),
            len(seconds),
        ]
        expected += [
            (device, plain(seconds[start]), plain(seconds[end - 1]), end - start)
            for start, end in pairwise(boundaries)
        ]
    assert_same_rows(sessions(rows, 60, {"ticks": Measure(F.sum, F.lit(1))}), expected)


def test_single_device_is_distributed_across_all_partitions(spark):
    single_device_df = (
        spark.range(90_000)
        .select(F.lit("shared"), F.timestamp_seconds("id"))
        .toDF("deviceId", "timestamp")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            size
            for _, size in collect_rows(
                partition_by_time_slice(single_device_df)
                .groupBy(F.spark_partition_id())
                .count()
            )
        ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < sum(partition_sizes) / 2
