"""An additive model of group effects for high-cardinality features such as device ids and grid cells.

A prediction is the sum of one effect per factor. Factors are fitted sequentially: each effect is the
group's mean residual after the earlier factors, shrunk towards zero for small groups. The model is
stored as one Parquet table per factor, fitted by an aggregation and applied by a join, so no part of
it has to fit on one machine.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import lookup_join
from fleetlake.tuning import BROADCAST_ROWS
from fleetlake.workspace import materialize


class Factor(NamedTuple):
    """A grouping factor. ``caution`` is the smoothing pseudo-count: a group of that size has its effect halved."""

    name: str
    keys: Sequence[Column | str]
    caution: float

    @property
    def group(self) -> Column:
        """The row's grouping keys, hashed to a 64-bit group id. Null is treated as a regular key value."""
        return F.xxhash64(F.lit(self.name), *self.keys)


# The intercept: a single group whose effect is the global mean.
OVERALL = Factor("overall", [], caution=0)


def _add_effect(
    df: DataFrame, group: Column, path: str, total_col: str, sign: int = 1
) -> DataFrame:
    effects = df.sparkSession.read.schema("group BIGINT, effect DOUBLE").parquet(path)
    num_groups = effects.count()
    if num_groups > BROADCAST_ROWS.of(df):
        # A lookup too large to broadcast scans its input twice, which would recompute all earlier lookups.
        df = materialize(df)
    joined = lookup_join(df.withColumn("group", group), effects, ["group"], num_groups)
    return joined.withColumn(
        total_col, F.col(total_col) + sign * F.coalesce("effect", F.lit(0.0))
    ).drop("group", "effect")


def fit_effects(
    train_df: DataFrame, target: Column, factors: Sequence[Factor], folder: str
) -> None:
    """Fit additive effects that estimate ``target`` and save one table per factor under ``folder``."""
    residuals = materialize(
        train_df.select(
            target.alias("residual"), *(f.group.alias(f.name) for f in factors)
        )
    )
    for factor in factors:
        path = f"{folder}/{factor.name}"
        group = F.col(factor.name)
        effect = F.sum("residual") / (F.count("*") + factor.caution)
        residuals.groupBy(group.alias("group")).agg(
            effect.alias("effect")
        ).write.parquet(path)
        residuals = _add_effect(residuals, group, path, "residual", sign=-1)


def with_effects(
    df: DataFrame, output_col: str, factors: Sequence[Factor], folder: str
) -> DataFrame:
    """Add the sum of the saved effects as ``output_col``. Unseen groups contribute zero."""
    df = df.withColumn(output_col, F.lit(0.0))
    for factor in factors:
        df = _add_effect(df, factor.group, f"{folder}/{factor.name}", output_col)
    return df
