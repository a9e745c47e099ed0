"""Per-device Kalman filtering of GPS speeds, parallelized across time slices with a prefix scan.

The filter is a recurrence, but writing its state as ``(a, b, c)``, with variance ``a / b`` and
estimate ``c / b``, turns each step into a 3 x 3 matrix multiplication, which is associative.
Cumulative products are computed within each time slice, then over each device's slice totals.
Each row's product is then applied to the initial state of its slice. All entries are non-negative,
so there is no numerical cancellation and the result matches the sequential filter.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.feeds import TICK_KEY, TRIP_GAP_S
from fleetlake.functions.clock import seconds_between
from fleetlake.functions.columns import measured
from fleetlake.operators.points import max_speed_per_tick
from fleetlake.operators.sequences import (
    GUEST,
    SLICE,
    slice_with_overlap,
    slice_window,
    drop_overlap_rows,
)


def _running_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``matrix`` with the cumulative product since the last ``restart`` row."""
    carry = np.eye(3)
    for batch in batches:
        products = batch["matrix"].flatten().to_numpy().reshape(-1, 3, 3).copy()
        restart = batch["restart"].to_numpy(zero_copy_only=False)
        if not restart[0]:
            products[0] = products[0] @ carry
        row_indices = np.arange(len(products))
        rows_since_restart = row_indices - np.maximum.accumulate(
            np.where(restart, row_indices, 0)
        )
        # Each pass doubles the number of steps that a row's product covers.
        stride = 1
        while (active_rows := row_indices[rows_since_restart >= stride]).size:
            combined = products[active_rows] @ products[active_rows - stride]
            # Normalize to prevent overflow. Only ratios matter, so the result is unchanged.
            products[active_rows] = combined / combined[:, 1:2, 1:2]
            stride *= 2
        carry = products[-1]
        matrices = pa.ListArray.from_arrays(
            np.arange(0, products.size + 1, 9, dtype=np.int32), products.ravel()
        )
        yield batch.set_column(
            batch.schema.get_field_index("matrix"), "matrix", matrices
        )


def _apply_running_products(steps_df: DataFrame, *sort_cols: str) -> DataFrame:
    return steps_df.sortWithinPartitions(*sort_cols).mapInArrow(
        _running_products, steps_df.schema.toNullable()
    )


def _matrix_column(*rows: list[Column | float]) -> Column:
    return F.array(*(F.lit(entry).cast("double") for row in rows for entry in row))


def smooth_speeds(
    gps_df: DataFrame,
    measurement_variance: float = 25.0,
    process_variance_per_s: float = 1.0,
) -> DataFrame:
    """Return each GPS reading with its ``smoothed_speed`` and the ``variance`` of that estimate.

    ``process_variance_per_s`` models drift in the true speed, and ``measurement_variance`` models
    receiver noise. The filter resets at the start of each trip.
    """
    readings_df = max_speed_per_tick(gps_df.filter(measured("speed").isNotNull()))
    window = slice_window()
    sliced_df = slice_with_overlap(readings_df, before_s=TRIP_GAP_S).withColumns(
        {
            "elapsed_s": seconds_between(F.lag("timestamp").over(window), "timestamp"),
            "restart": F.lag(GUEST, default=True).over(window),
            "ends_slice": F.lead("timestamp").over(window).isNull(),
        }
    )
    speed = F.col("speed")
    noise = measurement_variance
    drift = F.col("elapsed_s") * process_variance_per_s
    update_matrix = _matrix_column(
        [noise, noise * drift, 0], [1, drift + noise, 0], [speed, speed * drift, noise]
    )
    reset_matrix = _matrix_column([0, noise, 0], [0, 1, 0], [0, speed, 0])
    step_matrix = F.when(F.col("elapsed_s") <= TRIP_GAP_S, update_matrix).otherwise(
        reset_matrix
    )
    steps_df = (
        drop_overlap_rows(sliced_df).withColumn("matrix", step_matrix).drop("elapsed_s")
    )
    slice_products_df = _apply_running_products(
        steps_df, "deviceId", SLICE, "timestamp"
    )

    # A device's first step is a reset, so the middle column of its cumulative product is the state vector.
    device_window = Window.partitionBy("deviceId").orderBy(SLICE)
    matrix = F.col("matrix")
    slice_totals_df = slice_products_df.filter("ends_slice").select(
        "deviceId",
        SLICE,
        "matrix",
        F.lag(SLICE).over(device_window).isNull().alias("restart"),
        F.lead(SLICE).over(device_window).alias("next_slice"),
    )
    initial_states_df = _apply_running_products(
        slice_totals_df, "deviceId", SLICE
    ).select(
        "deviceId",
        F.col("next_slice").alias(SLICE),
        F.array(matrix[1], matrix[4], matrix[7]).alias("opening"),
    )

    initial_state = F.coalesce("opening", _matrix_column([0, 1, 0]))
    a, b, c = (
        sum(matrix[3 * row + column] * initial_state[column] for column in range(3))
        for row in range(3)
    )
    return slice_products_df.join(
        initial_states_df, ["deviceId", SLICE], "left"
    ).select(
        *TICK_KEY, "speed", (c / b).alias("smoothed_speed"), (a / b).alias("variance")
    )
