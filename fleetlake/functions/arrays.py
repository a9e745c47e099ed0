"""Helpers for expressions that operate on entire arrays."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once per row even if it is used for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def filter_array_items(
    items: Column, fields: Sequence[str], selector: Callable[..., np.ndarray]
) -> Column:
    """Filter an array of structs with a vectorized ``selector``, preserving element order.

    ``selector(offsets, *fields)`` receives the row offsets of a batch and one flattened NumPy array
    per field. It must return the sorted indexes of the elements to keep in the flattened arrays.
    """

    @F.arrow_udf("array<int>")
    def select_indexes(*arrays: pa.Array) -> pa.Array:
        input_offsets, *values = flatten_arrays(arrays)
        flat_indexes = selector(input_offsets, *values)
        output_offsets = np.searchsorted(flat_indexes, input_offsets)
        local_indexes = flat_indexes - np.repeat(
            input_offsets[:-1], np.diff(output_offsets)
        )
        return pa.ListArray.from_arrays(
            output_offsets.astype(np.int32), local_indexes.astype(np.int32)
        )

    return F.transform(
        select_indexes(*(items[field] for field in fields)), lambda index: items[index]
    )


def flatten_arrays(arrays: Sequence[pa.Array]) -> list[np.ndarray]:
    """Return the shared row offsets of parallel array columns, followed by each column's flattened values."""
    offsets = np.concatenate([[0], np.cumsum(arrays[0].value_lengths())])
    return [
        offsets,
        *(array.flatten().to_numpy(zero_copy_only=False) for array in arrays),
    ]


def concat_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges ``[start, start + size)`` and the offset of each range in the result."""
    offsets = np.cumsum(sizes) - sizes
    return np.repeat(starts - offsets, sizes) + np.arange(sizes.sum()), offsets
