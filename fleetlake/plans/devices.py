"""Health checks for tracking devices."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import GPS, TRAFFIC, VEHICLE, WEATHER
from fleetlake.operators import devices
from fleetlake.operators.messages import sent_ticks
from fleetlake.operators.smoothing import smooth_speeds
from fleetlake.operators.untangling import vehicle_tracks
from fleetlake.plans.setups import STANDALONE_CONFIG, Setup
from fleetlake.sources.tables import landed


def cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List reporting gaps that exceed a device's expected tick interval of 30 to 60 seconds."""
    return devices.find_reporting_gaps(landed(spark, data_dir, VEHICLE))


def clock_check(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Find device clocks that run fast or were reset by comparing event times with broker timestamps."""
    return devices.check_clock_skew(
        sent_ticks(setup.all_messages(spark, data_dir), "broker_time")
    )


def thermometer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each thermometer's bias relative to other devices at the same location and hour."""
    return devices.estimate_thermometer_bias(landed(spark, data_dir, WEATHER))


def gps_speed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each device's GPS speed against its speedometer."""
    return devices.check_gps_speed(
        landed(spark, data_dir, VEHICLE), landed(spark, data_dir, GPS)
    )


def gps_speed_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth GPS speeds with a Kalman filter that handles irregular sampling intervals."""
    return smooth_speeds(landed(spark, data_dir, GPS))


def heading_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stuck compasses by comparing reported headings with the actual direction of travel."""
    return devices.check_heading(landed(spark, data_dir, VEHICLE))


def frozen_camera_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cameras that repeatedly send the same snapshot."""
    return devices.find_frozen_camera_runs(landed(spark, data_dir, TRAFFIC))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish isolated position outliers from device IDs shared by multiple vehicles."""
    return devices.detect_impossible_travel(landed(spark, data_dir, VEHICLE))


def shared_id_tracks(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Split shared device IDs into per-vehicle tracks and write them to the ``vehicle_tracks`` table."""
    return (
        setup.lake(spark)
        .table("vehicle_tracks")
        .write(vehicle_tracks(landed(spark, data_dir, VEHICLE)))
    )
