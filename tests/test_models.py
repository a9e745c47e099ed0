"""Tests for model accuracy on held-out days and for data leakage from those days."""

from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from fleetlake.feeds import EMERGENCY, VEHICLE, WEATHER
from fleetlake.models import anomalies, duration
from fleetlake.models.styles import HABITS
from fleetlake.plans import learning
from fleetlake.plans import shared_sql as sql
from fleetlake.plans.setups import Setup
from fleetlake.sources.tables import landed
from tests import awkward_fleet
from tests.building import at, records, make_tick, write_tables
from tests.comparing import query_duckdb, assert_same_rows, collect_rows

TRAINING_CUTOFF = learning.TRAINING_ENDS.replace(tzinfo=None)


def table(df) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(df), columns=df.columns)


def test_speed_model_beats_mean_baseline(spark, large_sample_dir):
    moving_readings_sql = f"""
        SELECT DISTINCT deviceId, timestamp, lat, lon, speed FROM {sql.POSITIONS} WHERE speed > 0 AND speed <= 250"""
    readings = query_duckdb(moving_readings_sql, large_sample_dir)
    scored = table(learning.speed_model(spark, large_sample_dir))
    assert len(scored) == sum(reading[1] >= TRAINING_CUTOFF for reading in readings)
    baseline = np.mean(
        [reading[-1] for reading in readings if reading[1] < TRAINING_CUTOFF]
    )
    assert (scored.speed - scored.predicted_speed).abs().mean() <= 0.7 * (
        scored.speed - baseline
    ).abs().mean()


def test_duration_model_beats_median_baseline(spark, large_sample_dir):
    trips_sql = f"""
        SELECT min(timestamp), max(timestamp), {sql.seconds("min(timestamp)", "max(timestamp)")} / 60 AS minutes
        FROM {sql.TRIP_POINTS} GROUP BY deviceId, trip HAVING minutes BETWEEN 5 AND 360"""
    trips = query_duckdb(trips_sql, large_sample_dir)
    scored = table(learning.trip_duration_model(spark, large_sample_dir))
    assert sorted(scored.minutes) == pytest.approx(
        sorted(minutes for start, _, minutes in trips if start >= TRAINING_CUTOFF)
    )
    baseline = np.median(
        [minutes for _, end, minutes in trips if end < TRAINING_CUTOFF]
    )
    assert (scored.minutes - scored.predicted_minutes).abs().median() <= 0.9 * (
        scored.minutes - baseline
    ).abs().median()


def test_saved_model_reproduces_predictions(spark, sample_dir, lake):
    original_df = learning.trip_duration_model(spark, sample_dir, Setup(lake.root))
    trips_df = duration.examples(landed(spark, sample_dir, VEHICLE))
    rescored_df = duration.score(trips_df, lake.model("trip_duration").current_path())
    assert_same_rows(
        rescored_df.filter(rescored_df.start_time >= learning.TRAINING_ENDS).select(
            original_df.columns
        ),
        original_df,
    )


def test_risk_model_ranks_incidents_above_non_incidents(spark, large_sample_dir):
    scored = table(learning.incident_risk_model(spark, large_sample_dir))
    labels_sql = f"""
        SELECT deviceId, timestamp, max(coalesce({sql.IS_INCIDENT}, false)::INT)
        FROM {sql.filter_valid_ticks(sql.EMERGENCY_ROWS)} WHERE timestamp >= '{TRAINING_CUTOFF}' GROUP BY ALL"""
    assert_same_rows(
        scored[["deviceId", "timestamp", "label"]].values,
        query_duckdb(labels_sql, large_sample_dir),
    )
    num_positives = scored.label.sum()
    num_negatives = (scored.label == 0).sum()
    roc_auc = (
        scored.risk.rank()[scored.label == 1].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert scored.risk.between(0, 1).all() and roc_auc >= 0.62


@pytest.mark.overlapped
@pytest.mark.parametrize(("tables", "share"), [("sample", 0.9), ("large_sample", 0.6)])
def test_temperature_imputation_beats_mean_baseline(spark, data_dirs, tables, share):
    ticks = table(learning.temperature_imputation(spark, data_dirs[tables]))
    assert ticks.estimated.between(-50, 60).all() and ticks.filled.equals(
        ticks.measured.fillna(ticks.estimated)
    )
    baseline = ticks.measured[ticks.timestamp < TRAINING_CUTOFF].mean()
    held_out = ticks[ticks.timestamp >= TRAINING_CUTOFF]
    assert (held_out.measured - held_out.estimated).abs().mean() <= share * (
        held_out.measured - baseline
    ).abs().mean()


def _compute_relative_rmse(spark, data_dir: str) -> float:
    """Return the forecast RMSE divided by the RMSE of predicting each zone's historical mean."""
    baseline_sql = f"""
        SELECT {sql.cells(0.25)},
               count(DISTINCT (deviceId, date_trunc('hour', timestamp)))
                   FILTER (timestamp >= '{TRAINING_CUTOFF - timedelta(hours=120)}') / 120
        FROM {sql.POINTS} WHERE timestamp < '{TRAINING_CUTOFF}' GROUP BY ALL"""
    baseline = pd.DataFrame(
        query_duckdb(baseline_sql, data_dir), columns=["zone_y", "zone_x", "usual"]
    )
    forecasts = table(learning.traffic_forecast(spark, data_dir)).merge(
        baseline, how="outer"
    )
    assert len(forecasts) == 48 * len(baseline) and (forecasts.forecast >= 0).all()
    return np.linalg.norm(forecasts.vehicles - forecasts.forecast) / np.linalg.norm(
        forecasts.vehicles - forecasts.usual
    )


def test_forecast_beats_mean_baseline_on_noisy_counts(spark, large_sample_dir):
    assert _compute_relative_rmse(spark, large_sample_dir) < 1


def test_forecast_beats_mean_baseline_by_margin_in_dense_traffic(spark, tmp_path):
    rng, rows = np.random.default_rng(8), []
    for zone, hour in product(range(6), range(-120, 48)):
        timestamp = learning.TRAINING_ENDS + timedelta(hours=hour)
        is_rush_hour = timestamp.weekday() < 5 and timestamp.hour in (
            7,
            8,
            9,
            16,
            17,
            18,
        )
        vehicle_count = rng.poisson(
            (2 + 2 * zone) * (2 if is_rush_hour else 1 if timestamp.hour > 5 else 0.3)
        )
        rows += [
            make_tick(f"car-{n}", 0, 33.1 + zone / 4, -117.1, timestamp=timestamp)
            for n in range(vehicle_count)
        ]
    assert (
        _compute_relative_rmse(spark, write_tables(tmp_path, {VEHICLE: rows}, {}))
        <= 0.8
    )


@pytest.mark.overlapped
@pytest.mark.parametrize("tables", ["sample", "large_sample", "awkward"])
def test_driving_style_clusters_are_compact(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    devices = table(learning.driving_style_clusters(spark, data_dir))
    features_sql = f"""
        SELECT deviceId, avg(speed), stddev_pop(speed), avg((speed = 0)::INT), avg((speed > 110)::INT)
        FROM (SELECT DISTINCT deviceId, timestamp, speed FROM {sql.filter_valid_ticks(sql.VEHICLE_ROWS)})
        WHERE speed BETWEEN 0 AND 250 GROUP BY ALL HAVING count(*) >= 10"""
    assert_same_rows(
        devices[["deviceId", *HABITS]].values, query_duckdb(features_sql, data_dir)
    )

    scaled = (devices[HABITS] - devices[HABITS].mean()) / devices[HABITS].std(ddof=0)
    centroids = scaled.groupby(devices.cluster).mean()
    squared_distances = pd.DataFrame(
        {
            cluster: ((scaled - centroid) ** 2).sum(axis=1)
            for cluster, centroid in centroids.iterrows()
        }
    )
    assert set(devices.cluster) == {0, 1, 2, 3}
    assert (squared_distances.idxmin(axis=1) == devices.cluster).mean() >= 0.95
    assert (
        (scaled - centroids.loc[devices.cluster].values) ** 2
    ).values.sum() <= 0.6 * (scaled**2).values.sum()


def test_extreme_weather_outliers_are_flagged(spark, large_sample_dir, lake):
    readings = table(
        learning.weather_anomaly_scores(spark, large_sample_dir, Setup(lake.root))
    )
    is_outlier = (readings.windSpeed > 500) | (readings.airQualityIndex > 900)
    assert (
        is_outlier.any()
        and readings.flagged[is_outlier].all()
        and readings.flagged.mean() <= 0.02
    )
    assert (
        readings.score[readings.flagged].min() > readings.score[~readings.flagged].max()
    )

    medians = readings[list(anomalies.MEASURES)].median().to_dict()
    new_readings_df = records(
        spark,
        WEATHER,
        [
            make_tick("sound", 0, **medians),
            make_tick("broken", 0, **medians | {"windSpeed": 999.9}),
        ],
    )
    rescored_df = anomalies.score(
        new_readings_df, lake.model("weather_anomalies").current_path()
    )
    assert collect_rows(rescored_df.select("deviceId", "flagged")) == [
        ("sound", False),
        ("broken", True),
    ]


@pytest.mark.overlapped
@pytest.mark.parametrize(
    ("job", "feed", "truth", "forged", "output"),
    [
        (
            learning.speed_model,
            VEHICLE,
            "speed",
            lambda speed: speed / 2 if speed <= 250 else speed,
            "predicted_speed",
        ),
        (learning.incident_risk_model, EMERGENCY, "type", lambda _: "Fire", "risk"),
        (
            learning.temperature_imputation,
            WEATHER,
            "temperature",
            lambda _: 40.0,
            "estimated",
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, feed, truth, forged, output
):
    rows_by_feed = awkward_fleet.build_fleet_data()[0]
    cutoff = at(5_000)
    rows_by_feed[feed] = [
        (
            row | {truth: forged(row[truth])}
            if row[truth] and row["timestamp"] and row["timestamp"] >= cutoff
            else row
        )
        for row in rows_by_feed[feed]
    ]
    original_predictions, perturbed_predictions = (
        set(
            collect_rows(
                job(spark, data_dir, training_ends=cutoff).select(
                    "deviceId", "timestamp", output
                )
            )
        )
        for data_dir in (awkward_dir, write_tables(tmp_path / output, rows_by_feed, {}))
    )
    assert original_predictions and all(
        row[-1] is not None for row in original_predictions
    )
    assert_same_rows(perturbed_predictions, original_predictions)


@pytest.mark.overlapped
@pytest.mark.parametrize(
    ("job", "truth"),
    [
        (learning.traffic_forecast, "vehicles"),
        (learning.trip_duration_model, "minutes"),
    ],
)
def test_held_out_trips_do_not_leak_into_predictions(spark, tmp_path, job, truth):
    def run_job(held_out_interval_s: int) -> DataFrame:
        rows = [
            make_tick(
                f"car-{n}",
                day * 86_400 + n * 600 + step * interval_s,
                33 + step * n / 4_000,
                -117.0,
            )
            for day, interval_s in [(0, 30), (2, held_out_interval_s)]
            for n in range(1, 25)
            for step in range(12 + n)
        ]
        return job(
            spark,
            write_tables(
                tmp_path / f"{truth}-{held_out_interval_s}", {VEHICLE: rows}, {}
            ),
        )

    fast_df, slow_df = run_job(30), run_job(150)
    assert sorted(collect_rows(fast_df.select(truth))) != sorted(
        collect_rows(slow_df.select(truth))
    )
    assert_same_rows(fast_df.drop(truth), slow_df.drop(truth))


@pytest.mark.overlapped
@pytest.mark.parametrize(
    "job",
    [
        learning.speed_model,
        learning.trip_duration_model,
        learning.incident_risk_model,
        learning.temperature_imputation,
        learning.traffic_forecast,
        learning.driving_style_clusters,
        learning.weather_anomaly_scores,
    ],
)
def test_model_handles_single_vehicle_with_constant_values(spark, tmp_path, job):
    constant_fields = {
        "speed": 30.0,
        "temperature": 9.0,
        "precipitation": 0.0,
        "windSpeed": 5.0,
        "airQualityIndex": 40.0,
    }
    seconds = [day * 86_400 + minute * 60 for day in (0, 2) for minute in range(10)]
    rows = [
        make_tick("only", second, 33.0, -117.0, type="None", **constant_fields)
        for second in seconds
    ]
    data_dir = write_tables(
        tmp_path / job.__name__, dict.fromkeys([VEHICLE, WEATHER, EMERGENCY], rows), {}
    )
    scored = table(job(spark, data_dir))
    assert len(scored) and scored.notna().all(axis=None)
    assert np.isfinite(scored.select_dtypes("number")).all(axis=None)
