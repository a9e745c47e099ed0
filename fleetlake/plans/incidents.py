"""Analysis jobs for accident, fire, medical and police incidents."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import EMERGENCY, TRAFFIC, VEHICLE, WEATHER
from fleetlake.operators import events, incidents
from fleetlake.sources.tables import landed


def incident_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident counts by type and the incident rate per 1,000 ticks for each weather condition."""
    return incidents.rate_by_weather(
        landed(spark, data_dir, WEATHER), landed(spark, data_dir, EMERGENCY)
    )


def vehicles_near_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other vehicles within 500 m of each active incident in the two minutes after its report."""
    return incidents.vehicles_nearby(
        landed(spark, data_dir, EMERGENCY), landed(spark, data_dir, VEHICLE)
    )


def nearest_responders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three other vehicles that were closest to each active incident."""
    return incidents.nearest_responders(
        landed(spark, data_dir, EMERGENCY), landed(spark, data_dir, VEHICLE)
    )


def incident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean speeds near each active incident before and after it was reported."""
    return incidents.speed_impact(
        landed(spark, data_dir, EMERGENCY), landed(spark, data_dir, VEHICLE)
    )


def accident_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accident report to the vehicle's camera frames and speeds around the report time."""
    return incidents.accident_evidence(
        *(landed(spark, data_dir, feed) for feed in (EMERGENCY, TRAFFIC, VEHICLE))
    )


def incident_blackspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 grid cells by incident count normalised by traffic volume."""
    return incidents.rank_blackspots(
        landed(spark, data_dir, EMERGENCY), landed(spark, data_dir, VEHICLE)
    )


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incident reports into events: connected components of reports close in space and time."""
    return events.incident_clusters(landed(spark, data_dir, EMERGENCY))
