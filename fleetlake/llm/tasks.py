"""Helpers for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_TEXT_BATCH_SIZE = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``slice_bytes`` in ``column``, excluding each slice's last value."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy()
        split_indices = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // slice_bytes)) + 1
        )
        for start, stop in pairwise([0, *split_indices, batch.num_rows]):
            yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets delimiting its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def character_codes(texts: Iterable[str]) -> np.ndarray:
    """Return the low byte of every code point in ``texts`` as a flat array.

    Texts are encoded to UTF-32 in small batches to limit memory usage.
    """
    code_points = (
        np.frombuffer("".join(batch).encode("utf-32-le"), "<u4")
        for batch in batched(texts, _TEXT_BATCH_SIZE)
    )
    return np.concatenate(
        [np.empty(0, np.uint8), *(codes.astype(np.uint8) for codes in code_points)]
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of ``items`` delimited by element ``offsets``."""
    offsets_buffer = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def broadcast_cached_factory[Built](
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` and return a getter that computes and caches ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create
