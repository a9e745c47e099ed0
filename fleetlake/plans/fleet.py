"""Tables for fleet managers and their reporting tools."""

from pyspark.sql import DataFrame, SparkSession

from fleetlake.feeds import EMERGENCY, VEHICLE
from fleetlake.operators import fleet, ticks
from fleetlake.plans.setups import STANDALONE_CONFIG, Setup
from fleetlake.sources.tables import read_all_landed, landed


def tick_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the five feeds on the tick key into wide rows, dropping exact duplicates."""
    return ticks.complete_ticks(read_all_landed(spark, data_dir))


def tick_join_left(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Left join the vehicle feed to the other four feeds and write one wide row per vehicle tick."""
    return (
        setup.lake(spark)
        .table("wide_ticks")
        .write(ticks.join_deduplicated_ticks(read_all_landed(spark, data_dir)))
    )


def fleet_daily_report(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Write the daily report: distance, time on the road, top speed and incident count per device."""
    report = fleet.daily_report(
        landed(spark, data_dir, VEHICLE), landed(spark, data_dir, EMERGENCY)
    )
    return setup.lake(spark).table("fleet_daily_report").write(report)


def fleet_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fleet activity by fuel type, make and model, with subtotals."""
    return fleet.mix_rollup(landed(spark, data_dir, VEHICLE))


def vehicle_profile_history(
    spark: SparkSession, data_dir: str, setup: Setup = STANDALONE_CONFIG
) -> DataFrame:
    """Write each device's vehicle profile history with validity intervals (SCD Type 2)."""
    history = fleet.profile_history(landed(spark, data_dir, VEHICLE))
    return setup.lake(spark).table("vehicle_profile_history").write(history)
