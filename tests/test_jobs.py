"""Test each built-in job against its reference SQL and on empty tables."""

import importlib
import importlib.util
from collections import defaultdict

import pytest

from fleetlake.plans.registry import JOBS
from fleetlake.session import temporary_settings
from fleetlake.tuning import BLOCK_ROWS, BROADCAST_ROWS, EDGES_PER_CHUNK, SLICE_SECONDS
from tests.comparing import assert_matches_sql, plan_of


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]

# These jobs emit rows even for empty input: per feed, per column, or for the whole fleet or the destination cell.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_all_feeds": 5,
    "delivery_counts": 5,
    "lake_column_profile": 40,
    "fastest_routes": 1,
    "fleet_mix_rollup": 1,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

# These settings force small tables through the code paths intended for very large ones.
LARGE_SCALE_CONF = {
    SLICE_SECONDS.key: "70",
    BLOCK_ROWS.key: "2",
    BROADCAST_ROWS.key: "0",
    EDGES_PER_CHUNK.key: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}
TUNABLE_JOBS = (
    "accident_evidence",
    "air_quality_exposure",
    "convoy_pairs",
    "gps_speed_smoothing",
    "incident_clusters",
    "incident_speed_impact",
    "journey_times",
    "lake_merge_replay",
    "nearby_temperature_asof",
    "record_dedup",
    "stop_detection",
    "tick_join",
    "tick_join_left",
    "track_resample",
)


@pytest.fixture
def written(spark, monkeypatch):
    """Capture written DataFrames per session, since a job that writes its result returns only a scan of it."""
    dfs_by_session = defaultdict(list)
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def capture_write(df):
        dfs_by_session[df.sparkSession].append(df)
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return dfs_by_session


@pytest.mark.overlapped
@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dirs, written, name, tables):
    data_dir = data_dirs[tables]
    result_df = JOBS[name](spark, data_dir)
    rows = assert_matches_sql(result_df, get_reference_sql(name), data_dir)
    assert (
        rows or tables == "sample"
    ), "the made-up fleet should give every job something to find"
    plan = "".join(map(plan_of, [result_df, *written[spark]]))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.overlapped
@pytest.mark.parametrize("name", TUNABLE_JOBS)
def test_tuning_does_not_change_the_result(spark, awkward_dir, name):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )
