"""A daily per-device rollup that is updated incrementally when late or replayed records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from fleetlake.feeds import NUMBER, TEXT, TICK_KEY, TIME, build_schema
from fleetlake.functions.clock import utc_date
from fleetlake.functions.columns import all_not_null
from fleetlake.sources.lake import Lake
from fleetlake.workspace import materialize

_READING_SCHEMA = build_schema(
    deviceId=TEXT, timestamp=TIME, speed=NUMBER, day=DateType()
)
_DAILY_STATS_SCHEMA = build_schema(
    deviceId=TEXT,
    day=DateType(),
    readings=LongType(),
    mean_speed=NUMBER,
    top_speed=NUMBER,
    last_time=TIME,
    change=TEXT,
)
_ROLLUP_KEY = ["deviceId", "day"]


def _select_speed_readings(vehicle: DataFrame) -> DataFrame:
    return vehicle.filter(all_not_null(*TICK_KEY, "speed")).select(
        *TICK_KEY, "speed", utc_date().alias("day")
    )


def _aggregate_daily_stats(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy(*_ROLLUP_KEY).agg(
        F.count("*").alias("readings"),
        F.avg("speed").alias("mean_speed"),
        F.max("speed").alias("top_speed"),
        F.max("timestamp").alias("last_time"),
    )


class DailySpeedRollup:
    """Daily speed statistics per device (``figures``) and their deduplicated ``readings``, partitioned by day.

    The ``change`` column holds each row's latest change type: ``inserted``, ``updated`` or ``unchanged``.
    """

    def __init__(self, lake: Lake):
        self.figures = lake.partitioned_table(
            "daily_speeds", _DAILY_STATS_SCHEMA, "day"
        )
        self.readings = lake.partitioned_table(
            "daily_speeds_readings", _READING_SCHEMA, "day"
        )

    def start_from(self, vehicle: DataFrame) -> None:
        """Initialize the rollup from landed vehicle records if it does not exist."""
        if not self.figures.exists():
            self.readings.replace(_select_speed_readings(vehicle).distinct())
            self.figures.replace(
                _aggregate_daily_stats(self.readings.read()).withColumn(
                    "change", F.lit("unchanged")
                )
            )

    def update(self, vehicle: DataFrame) -> DataFrame:
        """Merge in vehicle records and return the full rollup. Only changed partitions are rewritten.

        Duplicate readings are ignored, and statistics are always recomputed from the stored readings.
        Updates are therefore idempotent, and retrying an interrupted update completes it.
        """
        incoming_df = materialize(_select_speed_readings(vehicle))
        days = self.readings.partitions_of(incoming_df)
        new_readings_df = materialize(incoming_df.subtract(self.readings.read(days)))
        if changed_days := self.readings.partitions_of(new_readings_df):
            self.readings.replace(
                self.readings.read(changed_days).unionByName(new_readings_df)
            )

        old_stats_df = self.figures.read(days).select(
            *_ROLLUP_KEY, F.struct("readings", "change").alias("old")
        )
        change_type = (
            F.when(F.isnull("old"), "inserted")
            .when(F.col("readings") > F.col("old.readings"), "updated")
            .otherwise(F.col("old.change"))
        )
        recomputed_df = materialize(
            _aggregate_daily_stats(self.readings.read(days)).join(
                old_stats_df, _ROLLUP_KEY, "left"
            )
        )
        stale_days_df = (
            recomputed_df.filter(~F.col("readings").eqNullSafe(F.col("old.readings")))
            .select("day")
            .distinct()
        )
        if stale_days := [day for (day,) in stale_days_df.collect()]:
            refreshed_df = recomputed_df.filter(F.col("day").isin(stale_days))
            self.figures.replace(
                refreshed_df.withColumn("change", change_type).drop("old")
            )
        return self.figures.read()
