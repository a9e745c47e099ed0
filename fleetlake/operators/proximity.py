"""Joins by closeness in place and time.

Rows are filed in buckets of map tile and period. A probe asks for the few buckets that its search
area touches, which makes the join an equi-join, and an exact test then decides. Tiles keep their
size at every latitude and wrap around the 180th meridian, so no pair is missed anywhere on earth.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.clock import period_index, add_seconds
from fleetlake.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_km,
    chord_km,
    point_from_columns,
)
from fleetlake.operators.joins import join_in_blocks, join_salted

BUCKET_KEYS = ("band", "tile", "period")


@dataclass(frozen=True)
class SearchBounds:
    """What a probe looks for: rows within ``radius_km``, from ``before_s`` earlier to ``after_s`` later.

    All bounds are included. Buckets are ``bucket_scale`` times as large as the reach: larger ones
    copy each probe less often, smaller ones test fewer pairs.
    """

    radius_km: float
    before_s: int = 0
    after_s: int = 0
    bucket_scale: int = 1

    @property
    def _angle(self) -> float:
        # A hair wider than the radius, so that rounding never hides a bucket from a probe.
        return self.radius_km / EARTH_RADIUS_KM * (1 + 1e-9)

    def _band(self, lat: Column) -> Column:
        return F.floor(F.radians(lat) / (self._angle * self.bucket_scale))

    def _tiles_around(self, band: Column) -> Column:
        height = self._angle * self.bucket_scale
        return F.greatest(
            F.floor(2 * math.pi / height * F.cos((band + 0.5) * height)), F.lit(1)
        )

    def _period(self, offset_s: int = 0) -> Column:
        length_s = max(self.before_s + self.after_s, 1) * self.bucket_scale
        return period_index(add_seconds("timestamp", offset_s), length_s)

    def filed(self, targets: DataFrame) -> DataFrame:
        """Add the one bucket that holds each row."""
        tiles = self._tiles_around(F.col("band"))
        return targets.withColumn("band", self._band(F.col("lat"))).withColumns(
            {
                "tile": F.pmod(F.floor(F.col("lon") / 360 * tiles), tiles),
                "period": self._period(),
            }
        )

    def typical_crowd(self, targets: DataFrame) -> float:
        """How many rows the bucket of an average row holds. This runs a job."""
        size = F.col("count").cast("double")
        buckets = self.filed(targets).groupBy(*BUCKET_KEYS).count()
        return buckets.agg(F.sum(size * size) / F.sum(size)).first()[0] or 1.0

    def searching(self, probes: DataFrame) -> DataFrame:
        """Repeat each row for every bucket that can hold a match."""
        lat = F.col("lat")
        lon = F.col("lon")
        angle_deg = math.degrees(self._angle)
        covers_pole = F.abs(lat) + angle_deg >= 90
        spread_deg = F.when(covers_pole, 180.0).otherwise(
            F.degrees(F.asin(math.sin(self._angle) / F.cos(F.radians(lat))))
        )
        tiles = self._tiles_around(F.col("band"))
        west = F.floor((lon - spread_deg) / 360 * tiles)
        east = F.least(F.floor((lon + spread_deg) / 360 * tiles), west + tiles - 1)
        bands = F.sequence(self._band(lat - angle_deg), self._band(lat + angle_deg))
        periods = F.sequence(self._period(-self.before_s), self._period(self.after_s))
        return (
            probes.withColumn("band", F.explode(bands))
            .withColumn("tile", F.explode(F.sequence(west, east)))
            .withColumn("tile", F.pmod(F.col("tile"), tiles))
            .withColumn("period", F.explode(periods))
        )


def join_nearby(
    probes: DataFrame, targets: DataFrame, reach: SearchBounds, same: Sequence[str] = ()
) -> DataFrame:
    """One row per probe and target within its reach, for two tables or two watermarked streams.

    Both need ``timestamp``, ``lat`` and ``lon``, and must agree in the columns ``same``. The result
    has the probe's columns, the target's other ones with the prefix ``near_``, and ``distance_km``.
    """
    keys = [*same, *BUCKET_KEYS]
    axes = cartesian_km(point_from_columns())
    searching = reach.searching(probes.withColumns(axes))
    filed = reach.filed(targets.withColumns(axes))
    filed = filed.withColumnsRenamed(
        {name: f"near_{name}" for name in filed.columns if name not in keys}
    )
    join = join_salted if probes.isStreaming else join_in_blocks
    pairs = join(searching, filed, keys)

    # The straight line through the earth orders pairs as the great circle does, without trigonometry.
    dx, dy, dz = (F.col(axis) - F.col(f"near_{axis}") for axis in axes)
    chord_squared = dx * dx + dy * dy + dz * dz
    diameter = 2 * EARTH_RADIUS_KM
    in_time = F.col("near_timestamp").between(
        F.col("timestamp") - F.expr(f"INTERVAL {reach.before_s} SECONDS"),
        F.col("timestamp") + F.expr(f"INTERVAL {reach.after_s} SECONDS"),
    )
    return (
        pairs.filter((chord_squared <= chord_km(reach.radius_km) ** 2) & in_time)
        .withColumn("distance_km", diameter * F.asin(F.sqrt(chord_squared) / diameter))
        .drop(*BUCKET_KEYS, *axes, *(f"near_{axis}" for axis in axes))
    )
