"""Exact percentiles for groups of any size.

Spark's exact ``percentile`` collects all values of a group in one task. This module instead splits a
group's distinct values into narrow buckets, which are counted and ranked in parallel.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps a group's size to a 1-based rank within the sorted group.
RankFunction = Callable[[Column], Column]

# Buckets are log-scaled, each about 1.5% wide, so fewer than 100,000 cover the full range of a double.
_BUCKETS_PER_LOG_UNIT = 64


def percentile(percent: int) -> RankFunction:
    """Return the rank function for the nearest-rank percentile, ceil(percent * size / 100)."""
    return lambda size: F.call_function("div", size * percent + 99, F.lit(100))


def upper_median(size: Column) -> Column:
    """Return the rank of the upper median; ``percentile(50)`` gives the lower median."""
    return F.shiftright(size, 1) + 1


def get_values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return each group's ``size`` and the value at each named rank. Keys and values must not be null."""
    bucket = F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
        .withColumn("range", bucket)
    )

    def contains_rank(
        rank_fn: RankFunction, last_rank: Column, length: Column
    ) -> Column:
        return rank_fn(F.col("size")).between(last_rank - length + 1, last_rank)

    group_window = Window.partitionBy(*keys)
    rank_matches = F.array(
        *(
            contains_rank(rank_fn, F.col("range_end"), F.col("length"))
            for rank_fn in ranks.values()
        )
    )
    target_buckets = (
        value_counts.groupBy(*keys, "range")
        .agg(F.sum("copies").alias("length"))
        .withColumn("range_end", F.sum("length").over(group_window.orderBy("range")))
        .withColumn("size", F.sum("length").over(group_window))
        .filter(F.array_contains(rank_matches, True))
    )
    bucket_window = Window.partitionBy(*keys, "range").orderBy(value_col)
    cumulative_count = (
        F.col("range_end") - F.col("length") + F.sum("copies").over(bucket_window)
    )
    agg_exprs = (
        F.max(
            F.when(
                contains_rank(rank_fn, F.col("last_copy"), F.col("copies")),
                F.col(value_col),
            )
        ).alias(name)
        for name, rank_fn in ranks.items()
    )
    ranked = value_counts.join(target_buckets, [*keys, "range"]).withColumn(
        "last_copy", cumulative_count
    )
    return ranked.groupBy(*keys).agg(F.max("size").alias("size"), *agg_exprs)
