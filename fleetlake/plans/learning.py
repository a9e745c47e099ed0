"""Machine learning jobs. Each fits a model on lake data, saves it to the lake and scores with the saved model.

Supervised models train only on data before ``training_ends``, so later rows act as a holdout set
for estimating production performance.
"""

from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, TICK_KEY, VEHICLE, WEATHER
from fleetlake.models import anomalies, duration, risk, speed, styles, temperature
from fleetlake.models.forecast import hourly_forecast
from fleetlake.operators.points import POINT_COLUMNS
from fleetlake.plans.setups import STANDALONE_CONFIG, Setup
from fleetlake.sources.lake import Lake
from fleetlake.sources.tables import landed
from fleetlake.workspace import materialize

TRAINING_ENDS = datetime(2024, 3, 12, tzinfo=UTC)


def _fit_and_score(
    model: ModuleType,
    train_df: DataFrame,
    inference_df: DataFrame,
    lake: Lake,
    name: str,
) -> DataFrame:
    """Fit and save the model, then score ``inference_df``. The output column is null if ``train_df`` is empty."""
    if train_df.isEmpty():
        return inference_df.withColumn(model.OUTPUT, F.lit(None).cast("double"))
    with lake.model(name).writing() as model_dir:
        model.fit(train_df, model_dir)
    return model.score(inference_df, model_dir)


def speed_model(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = STANDALONE_CONFIG,
    training_ends: datetime = TRAINING_ENDS,
) -> DataFrame:
    """Train a speed model on location, time and weather features, and score the holdout readings."""
    readings = speed.examples(
        landed(spark, data_dir, VEHICLE), landed(spark, data_dir, WEATHER)
    )
    is_train = F.col("timestamp") < training_ends
    scored = _fit_and_score(
        speed,
        readings.filter(is_train),
        readings.filter(~is_train),
        setup.lake(spark),
        "speed",
    )
    return scored.select(*POINT_COLUMNS, "speed", speed.OUTPUT)


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = STANDALONE_CONFIG,
    training_ends: datetime = TRAINING_ENDS,
) -> DataFrame:
    """Train a duration model on trip start and end points, and score the holdout trips."""
    trips = materialize(duration.examples(landed(spark, data_dir, VEHICLE)))
    train_df = trips.filter(F.col("end_time") < training_ends)
    test_df = trips.filter(F.col("start_time") >= training_ends)
    scored = _fit_and_score(
        duration, train_df, test_df, setup.lake(spark), "trip_duration"
    )
    return scored.select("deviceId", "start_time", "minutes", duration.OUTPUT)


def incident_risk_model(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = STANDALONE_CONFIG,
    training_ends: datetime = TRAINING_ENDS,
) -> DataFrame:
    """Train an incident risk model on driving and weather features, and score the holdout ticks."""
    ticks = materialize(
        risk.examples(
            *(landed(spark, data_dir, feed) for feed in (EMERGENCY, VEHICLE, WEATHER))
        )
    )
    is_train = F.col("timestamp") < training_ends
    scored = _fit_and_score(
        risk,
        ticks.filter(is_train),
        ticks.filter(~is_train),
        setup.lake(spark),
        "incident_risk",
    )
    return scored.select(*TICK_KEY, "label", risk.OUTPUT).fillna({risk.OUTPUT: 0.0})


def temperature_imputation(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = STANDALONE_CONFIG,
    training_ends: datetime = TRAINING_ENDS,
) -> DataFrame:
    """Impute temperatures that are missing because of a misspelt field name, and write the result to the lake."""
    lake = setup.lake(spark)
    ticks = materialize(temperature.examples(landed(spark, data_dir, WEATHER)))
    train_df = ticks.filter(
        (F.col("timestamp") < training_ends) & F.isnotnull("measured")
    )
    scored = _fit_and_score(temperature, train_df, ticks, lake, "temperature")
    filled_col = F.coalesce("measured", temperature.OUTPUT).alias("filled")
    return lake.table("temperatures_filled").write(
        scored.select(*TICK_KEY, "measured", temperature.OUTPUT, filled_col)
    )


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    setup: Setup = STANDALONE_CONFIG,
    training_ends: datetime = TRAINING_ENDS,
) -> DataFrame:
    """Forecast hourly vehicle counts per zone over a 48-hour horizon and write them with the actual counts."""
    forecast = hourly_forecast(landed(spark, data_dir, VEHICLE), training_ends)
    return setup.lake(spark).table("traffic_forecast").write(forecast)


def driving_style_clusters(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Cluster vehicles into four driving styles using speed features."""
    features_df = materialize(styles.examples(landed(spark, data_dir, VEHICLE)))
    scored = _fit_and_score(
        styles, features_df, features_df, setup.lake(spark), "driving_styles"
    )
    return scored.withColumn(styles.OUTPUT, F.col(styles.OUTPUT).cast("int"))


def weather_anomaly_scores(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Compute an anomaly score for each weather reading and flag outliers to detect faulty sensors."""
    readings = materialize(anomalies.build_examples(landed(spark, data_dir, WEATHER)))
    inference_df = readings.withColumn("flagged", F.lit(False))
    scored = _fit_and_score(
        anomalies, readings, inference_df, setup.lake(spark), "weather_anomalies"
    )
    return scored.select(*readings.columns, anomalies.OUTPUT, "flagged")
