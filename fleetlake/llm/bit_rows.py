"""Bit matrices with rows packed into 64-bit words, so each NumPy operation processes 64 columns at once."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from fleetlake.llm.tasks import sizes_to_offsets

WORD_BITS = 64
ALL_BITS = ~np.uint64(0)


def prefix_masks(ends: np.ndarray, column_count: int) -> np.ndarray:
    """Return one bitmask per value in ``ends``, with bits set for columns ``[0, end)``."""
    bit_counts = np.clip(
        np.minimum(ends, column_count)[:, None] - np.arange(0, column_count, WORD_BITS),
        0,
        WORD_BITS,
    )
    return np.array([(1 << bits) - 1 for bits in range(WORD_BITS + 1)], np.uint64).take(
        bit_counts
    )


def missing_key_masks(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return one bitmask per key in ``range(key_count)``, with bits set for the columns of ``keys`` that lack it."""
    row_bytes = -(-keys.shape[1] // WORD_BITS) * 8
    masks = np.full(key_count * row_bytes, 0xFF, np.uint8)
    for bit in range(8):
        byte_offsets = np.multiply(keys[:, bit::8], row_bytes, dtype=np.intp)
        byte_offsets += np.arange(byte_offsets.shape[1])
        masks[byte_offsets] = masks.take(byte_offsets) & ~np.uint8(1 << bit)
    return masks.view("<u8").reshape(key_count, -1)


def iter_set_bits(
    matrix: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indexes of set bits in batches of about ``batch_size``, grouping nearby columns."""
    word_indexes, row_indexes = np.nonzero(matrix.T)
    words = matrix[row_indexes, word_indexes]
    batch_starts = np.flatnonzero(
        np.diff(
            sizes_to_offsets(np.bitwise_count(words))[:-1] // batch_size, prepend=-1
        )
    )
    for start, end in pairwise([*batch_starts, len(words)]):
        bit_positions = np.flatnonzero(
            np.unpackbits(words[start:end].view(np.uint8), bitorder="little")
        )
        entry_indexes = start + bit_positions // WORD_BITS
        yield row_indexes[entry_indexes], word_indexes[
            entry_indexes
        ] * WORD_BITS + bit_positions % WORD_BITS


class BitCounts:
    """Bit-sliced counters for each position in a bit matrix. Each bit plane holds up to two matrices (carry-save)."""

    def __init__(self, shape: tuple[int, int]):
        self._shape = shape
        self._digits: list[list[np.ndarray]] = []

    def add(self, matrix: np.ndarray) -> None:
        """Increment the counter for each set bit. Takes ownership of ``matrix`` and may modify it in place."""
        for plane in self._digits:
            if len(plane) == 1:
                plane.append(matrix)
                return
            _, matrix = _carry_save_add(plane[0], plane.pop(), matrix)
        self._digits.append([matrix])

    def at_most(self, limits: np.ndarray) -> np.ndarray:
        """Return a bitmask of positions whose count is at most their row's limit. This invalidates the counters."""
        carry, exceeds = np.zeros((2, *self._shape), np.uint64)
        planes = [*self._digits, []]
        limits = np.minimum(limits, (1 << len(planes)) - 1)[:, None]
        for bit, plane in enumerate(planes):
            total, carry = _carry_save_add(
                *plane, *np.zeros((2 - len(plane), *self._shape), np.uint64), carry
            )
            exceeds = exceeds & total | (exceeds | total) & np.where(
                limits >> bit & 1, np.uint64(0), ALL_BITS
            )
        return ~exceeds


def _carry_save_add(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bit matrices bitwise, overwriting ``first`` with the sum and ``second`` with the carry."""
    first ^= second
    second ^= third
    second |= first
    first ^= third
    second ^= first
    return first, second
