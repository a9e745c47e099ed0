"""Combine feature hashes into SimHash fingerprints by bitwise majority vote (Charikar, 2002)."""

import numpy as np

from fleetlake.llm.tasks import sizes_to_offsets, segment_positions

_UINT8_MAX = 255


def majority_bits(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """For each consecutive group of unsigned ``hashes``, return the bits set in more than half of them.

    An empty group yields zero. Each byte of a word acts as a counter for one bit, so eight passes
    count all bits. Groups are summed in chunks of at most 255 hashes to avoid overflowing a byte.
    """
    hash_bytes = hashes.itemsize
    chunk_counts = -(-group_sizes // _UINT8_MAX)
    starts = (
        np.repeat(sizes_to_offsets(group_sizes)[:-1], chunk_counts)
        + segment_positions(chunk_counts) * _UINT8_MAX
    )
    low_bit_mask = hashes.dtype.type(int.from_bytes(b"\x01" * hash_bytes))
    bit_counts = np.zeros((len(starts) + 1, hash_bytes, 8), dtype=np.int32)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> bit) & low_bit_mask, starts, dtype=hashes.dtype
        )
        bit_counts[1:, :, bit] = sums.view(np.uint8).reshape(-1, hash_bytes)
    votes = np.diff(
        np.cumsum(bit_counts, axis=0, out=bit_counts)[sizes_to_offsets(chunk_counts)],
        axis=0,
    )
    is_set = votes > (group_sizes // 2)[:, None, None]
    return np.packbits(is_set, bitorder="little").view(hashes.dtype)
