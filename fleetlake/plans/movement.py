"""Vehicle movement jobs: arrivals, trips, stops and tracks."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import VEHICLE
from fleetlake.operators import trips
from fleetlake.operators.simplify import simplify_tracks
from fleetlake.sources.tables import landed


def arrival_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first time each vehicle came within 5 km of the destination."""
    return trips.detect_arrivals(landed(spark, data_dir, VEHICLE))


def route_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each position onto the straight-line route from origin to destination."""
    return trips.route_progress(landed(spark, data_dir, VEHICLE))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, elapsed time, implied speed and bearing between each device's consecutive positions."""
    return trips.segments(landed(spark, data_dir, VEHICLE))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each device's ticks into trips, splitting on gaps over three minutes, and summarise each trip."""
    return trips.trip_summary(landed(spark, data_dir, VEHICLE))


def journey_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each completed origin-to-destination journey with its duration."""
    return trips.find_journeys(landed(spark, data_dir, VEHICLE))


def trip_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and durations by origin and destination grid cell."""
    return trips.trip_flows(landed(spark, data_dir, VEHICLE))


def stop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops where a vehicle kept reporting while stationary for at least two minutes."""
    return trips.detect_stops(landed(spark, data_dir, VEHICLE))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular tracks to aligned one-minute intervals for map replay and fleet snapshots."""
    return trips.resample(landed(spark, data_dir, VEHICLE))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for map rendering, keeping only the points that define their shape."""
    return simplify_tracks(landed(spark, data_dir, VEHICLE))
