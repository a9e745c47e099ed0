"""Anomaly detection for weather readings, based on the Mahalanobis distance.

Faulty sensors would inflate the covariance and mask their own outliers, and a mixture model would
assign their repeated error codes a separate cluster. Instead, a single mean and covariance are
fitted, then iteratively refitted with the outliers excluded.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY
from fleetlake.functions.columns import all_not_null

OUTPUT = "score"
MEASURES = ("precipitation", "windSpeed", "airQualityIndex")

_FITS = 3
# Added to each variance to keep scores finite when a measure is constant.
_MIN_VARIANCE = 1e-6


def build_examples(weather: DataFrame) -> DataFrame:
    """Return the distinct raw readings whose tick key and three measures are all non-null."""
    return (
        weather.filter(all_not_null(*TICK_KEY, *MEASURES))
        .select(*TICK_KEY, *MEASURES)
        .distinct()
    )


def _mahalanobis_distance(mean: list[float], covariance: list[float]) -> Column:
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.reshape(covariance, (len(MEASURES), -1))
    )
    whitening = (
        eigenvectors / np.sqrt(np.maximum(eigenvalues, 0) + _MIN_VARIANCE)
    ).T.tolist()
    centred = [F.col(name) - column_mean for name, column_mean in zip(MEASURES, mean)]
    return F.sqrt(
        sum(
            sum(weight * value for weight, value in zip(axis, centred)) ** 2
            for axis in whitening
        )
    )


def fit(readings: DataFrame, folder: str, contamination: float = 0.015) -> None:
    """Fit and save the mean, covariance and score threshold that flags a ``contamination`` fraction of readings."""
    moments = [
        F.array(*map(F.avg, MEASURES)),
        F.array(*(F.covar_pop(x, y) for x, y in product(MEASURES, repeat=2))),
    ]
    inliers = readings
    for _ in range(_FITS):
        mean, covariance = inliers.agg(*moments).first()
        distance = _mahalanobis_distance(mean, covariance)
        threshold = readings.agg(
            F.percentile_approx(distance, 1 - contamination, 1_000)
        ).first()[0]
        inliers = readings.filter(distance <= threshold)
    model = {
        "mean": F.lit(mean),
        "covariance": F.lit(covariance),
        "threshold": F.lit(threshold),
    }
    readings.sparkSession.range(1, numPartitions=1).withColumns(model).drop(
        "id"
    ).write.parquet(folder)


def score(readings: DataFrame, folder: str) -> DataFrame:
    """Add each reading's anomaly ``score`` and a ``flagged`` column for scores above the saved threshold."""
    model = readings.sparkSession.read.parquet(folder).first()
    scored = readings.withColumn(
        OUTPUT, _mahalanobis_distance(model.mean, model.covariance)
    )
    return scored.withColumn("flagged", F.col(OUTPUT) > model.threshold)
