"""Driving style segmentation: k-means clustering of per-device speed profiles."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY
from fleetlake.functions.columns import measured
from fleetlake.operators.points import filter_valid_ticks

OUTPUT = "cluster"
HABITS = ["mean_speed", "speed_sd", "still_share", "fast_share"]


def examples(
    vehicle: DataFrame, min_readings: int = 10, high_speed_kmh: float = 110
) -> DataFrame:
    """Compute the speed profile of each device with at least ``min_readings`` distinct readings."""
    speed = F.col("speed")
    return (
        filter_valid_ticks(vehicle)
        .filter(measured("speed").isNotNull())
        .select(*TICK_KEY, speed)
        .distinct()
        .groupBy("deviceId")
        .agg(
            F.avg(speed).alias("mean_speed"),
            F.stddev_pop(speed).alias("speed_sd"),
            (F.count_if(speed == 0) / F.count("*")).alias("still_share"),
            (F.count_if(speed > high_speed_kmh) / F.count("*")).alias("fast_share"),
            F.count("*").alias("readings"),
        )
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )


def fit(profiles: DataFrame, folder: str, num_clusters: int = 4) -> None:
    """Fit and save a pipeline that standardizes and clusters the speed profiles."""
    # Spark's k-means cannot handle a single centroid, so identical profiles are assigned to cluster 0 directly.
    if profiles.select(HABITS).distinct().limit(2).count() > 1:
        clustering = KMeans(
            k=num_clusters, predictionCol=OUTPUT, maxIter=60, tol=1e-3, seed=1
        )
    else:
        clustering = SQLTransformer(statement=f"SELECT *, 0 AS {OUTPUT} FROM __THIS__")
    stages = [
        VectorAssembler(inputCols=HABITS, outputCol="habits"),
        StandardScaler(inputCol="habits", outputCol="features", withMean=True),
        clustering,
    ]
    Pipeline(stages=stages).fit(profiles).save(folder)


def score(profiles: DataFrame, folder: str) -> DataFrame:
    """Assign each device to the ``cluster`` with the nearest centroid."""
    return (
        PipelineModel.load(folder).transform(profiles).select(*profiles.columns, OUTPUT)
    )
