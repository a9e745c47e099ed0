"""Skew-resistant window operations over the ordered rows of each key.

A window over ``deviceId`` sends all of a device's rows to one task, and a factory-default id can account
for a third of the lake. Each key's rows are therefore partitioned into time *slices*, 15 minutes by
default, and sorted only within their slice. Dependencies across slices are handled in one of two ways:

* for a bounded lookback or lookahead, rows near a boundary are replicated across it (``slice_with_overlap``);
* otherwise each slice is pre-aggregated, and the per-key window runs only over the slice summaries.
  Their number depends on the time range covered, not on the key's row count.

Keys must not be null, and the ordering columns must uniquely identify each row within a key.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlake.functions.clock import period_index, seconds_between, add_seconds
from fleetlake.tuning import SLICE_SECONDS

SLICE, GUEST = "slice", "guest"

DEVICE_KEYS = ("deviceId",)
TIME_ORDER = ("timestamp",)


class Measure(NamedTuple):
    """An aggregate over a run of rows: a per-row ``value`` combined with ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[Column | str], Column]
    value: Column

    def of_both(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.combine is F.sum:
            return F.coalesce(left + right, left, right)
        return {F.min: F.least, F.max: F.greatest}[self.combine](left, right)


def slice_window(
    order_by: Sequence[str | Column] = TIME_ORDER, keys: Sequence[str] = DEVICE_KEYS
) -> WindowSpec:
    """Return an ordered window partitioned by slice and key."""
    return Window.partitionBy(SLICE, *keys).orderBy(*order_by)


def partition_by_time_slice(
    df: DataFrame, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Assign rows to time slices and repartition by slice and key.

    Input that already has a ``slice`` column is returned unchanged. It must be non-decreasing within each key.
    """
    if SLICE in df.columns:
        return df
    # If the index were nullable, Spark would add a filter to only one of the two branches that read
    # this DataFrame, and would then shuffle it once per branch.
    slice_index = F.coalesce(period_index("timestamp", SLICE_SECONDS.of(df)), F.lit(0))
    return df.withColumn(SLICE, slice_index).repartition(SLICE, *keys)


def slice_with_overlap(df: DataFrame, before_s: int = 0, after_s: int = 0) -> DataFrame:
    """Assign rows to overlapping time slices, extended by ``before_s`` seconds before and ``after_s`` after.

    Replicated rows are flagged as ``guest``. Apply ``slice_window`` windows, then ``drop_overlap_rows``.
    """
    slice_s = SLICE_SECONDS.of(df)
    first_slice = period_index(add_seconds("timestamp", -after_s), slice_s)
    last_slice = period_index(add_seconds("timestamp", before_s), slice_s)
    replicated = df.withColumn(SLICE, F.explode(F.sequence(first_slice, last_slice)))
    return replicated.withColumn(
        GUEST, F.col(SLICE) != period_index("timestamp", slice_s)
    )


def drop_overlap_rows(df: DataFrame) -> DataFrame:
    """Drop the replicated rows added by ``slice_with_overlap``."""
    return df.filter(~F.col(GUEST)).drop(GUEST)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_neighbours(
    df: DataFrame,
    order_by: Sequence[str] = TIME_ORDER,
    keys: Sequence[str] = DEVICE_KEYS,
) -> DataFrame:
    """Add each row's ``previous`` and ``following`` row and its 1-based ``position``, across all slices of its key."""
    df = partition_by_time_slice(df, keys)
    row = F.struct(
        *order_by,
        *(name for name in df.columns if name not in {*keys, *order_by, SLICE}),
    )
    across_slices = Window.partitionBy(*keys).orderBy(SLICE)
    within_slice = slice_window(order_by, keys)
    slice_boundaries = (
        df.groupBy(SLICE, *keys)
        .agg(
            F.min(row).alias("first"),
            F.max(row).alias("last"),
            F.count("*").alias("size"),
        )
        .select(
            *keys,
            SLICE,
            F.lag("last").over(across_slices).alias("previous"),
            F.lead("first").over(across_slices).alias("following"),
            F.coalesce(
                F.sum("size").over(_preceding_frame(across_slices)), F.lit(0)
            ).alias("position"),
        )
    )
    return df.join(slice_boundaries.hint("merge"), [SLICE, *keys]).withColumns(
        {
            "previous": F.coalesce(F.lag(row).over(within_slice), "previous"),
            "following": F.coalesce(F.lead(row).over(within_slice), "following"),
            "position": F.col("position") + F.row_number().over(within_slice),
        }
    )


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, Measure],
    order_by: Sequence[str] = TIME_ORDER,
    keys: Sequence[str] = DEVICE_KEYS,
) -> DataFrame:
    """Add a running aggregate per key for each measure, up to and including the current row."""
    df = partition_by_time_slice(df, keys).withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    prior_slices = _preceding_frame(Window.partitionBy(*keys).orderBy(SLICE))
    current_slice = _cumulative_frame(slice_window(order_by, keys))
    agg_exprs = {name: measure.combine(name) for name, measure in measures.items()}
    prefix = F.struct(
        *(expr.over(prior_slices).alias(name) for name, expr in agg_exprs.items())
    )
    prefix_aggregates = (
        df.groupBy(SLICE, *keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .select(*keys, SLICE, prefix.alias("opening"))
    )
    running_aggregates = {
        name: measure.of_both(
            F.col("opening")[name], agg_exprs[name].over(current_slice)
        )
        for name, measure in measures.items()
    }
    return (
        df.join(prefix_aggregates.hint("merge"), [SLICE, *keys])
        .withColumns(running_aggregates)
        .drop("opening")
    )


def sessions(df: DataFrame, gap_s: int, measures: Mapping[str, Measure]) -> DataFrame:
    """Sessionize each device's rows, starting a new session after more than ``gap_s`` seconds of inactivity.

    Returns one row per session with ``deviceId``, ``start_time``, ``end_time`` and the measures. Rows in
    the same ``gap_s``-second period always share a session, so they are pre-aggregated before the shuffle.
    """
    periods = df.groupBy("deviceId", period_index("timestamp", gap_s)).agg(
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        *(
            measure.combine(measure.value).alias(name)
            for name, measure in measures.items()
        ),
    )
    window = Window.partitionBy("deviceId").orderBy("start_time")
    is_new_session = (
        seconds_between(F.lag("end_time").over(window), "start_time") > gap_s
    )
    return (
        periods.withColumn("opens", is_new_session)
        .withColumn("session", F.count_if("opens").over(_cumulative_frame(window)))
        .groupBy("deviceId", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            *(measure.combine(name).alias(name) for name, measure in measures.items()),
        )
        .drop("session")
    )


def aggregate_runs(
    df: DataFrame,
    is_boundary: Callable[[Column, Column], Column],
    measures: Mapping[str, Measure] | None = None,
    order_by: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Aggregate each maximal run of a device's consecutive rows into one row (gaps and islands).

    ``is_boundary(previous, current)`` takes two rows as structs and returns whether a new run starts between
    them. The result has ``deviceId``, the ``first`` and ``last`` row as structs, ``size`` and the measures.
    """
    measures = {"size": Measure(F.sum, F.lit(1)), **(measures or {})}
    agg_exprs = [
        measure.combine(name).alias(name) for name, measure in measures.items()
    ]
    df = partition_by_time_slice(df)
    row = F.struct(
        *order_by,
        *(name for name in df.columns if name not in {"deviceId", *order_by, SLICE}),
    )

    def merge_adjacent_runs(
        runs: DataFrame, partition_col: str, force_boundary: Column
    ) -> DataFrame:
        window = Window.partitionBy(partition_col, "deviceId").orderBy(*order_by)
        is_new_run = force_boundary | is_boundary(F.col("before"), F.col("first"))
        return (
            runs.withColumn("before", F.lag("last").over(window))
            .withColumn("is_final", F.lead(F.lit(False), default=True).over(window))
            .withColumn(
                "run",
                F.count_if(F.col("before").isNotNull() & is_new_run).over(
                    _cumulative_frame(window)
                ),
            )
            .groupBy(partition_col, "deviceId", "run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max("is_final").alias("is_final"),
                *agg_exprs,
            )
        )

    single_row_runs = df.select(
        "deviceId",
        SLICE,
        *order_by,
        row.alias("first"),
        row.alias("last"),
        *(measure.value.alias(name) for name, measure in measures.items()),
    )
    slice_runs = merge_adjacent_runs(single_row_runs, SLICE, F.lit(False))
    # Only the first and last run of a slice can cross a slice boundary. Those share one window partition
    # per device (null ``lane``); all other runs are complete and stay partitioned by slice.
    is_initial = F.col("run") == 0
    keyed_runs = slice_runs.withColumns(
        {
            "is_initial": is_initial,
            "lane": F.when(~is_initial & ~F.col("is_final"), F.col(SLICE)),
            **{name: F.col("first")[name] for name in order_by},
        }
    )
    return merge_adjacent_runs(keyed_runs, "lane", ~F.col("is_initial")).select(
        "deviceId", "first", "last", *measures
    )
