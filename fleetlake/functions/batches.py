"""Rebatch Arrow data within a task for vectorized NumPy processing across rows or groups."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that every output batch except the last has at least ``min_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def group_start_mask(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal ``keys``. Keys must be non-null."""
    is_group_start = np.zeros(batch.num_rows, dtype=bool)
    is_group_start[:1] = True
    for key in keys:
        is_group_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return is_group_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys`` so that no group spans multiple batches."""
    pending_group = None
    for batch in filter(len, batches):
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        last_group_start = np.flatnonzero(group_start_mask(combined, keys))[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending_group = combined.slice(last_group_start)
    if pending_group is not None:
        yield pending_group
