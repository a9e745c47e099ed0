"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved coders (Giesen, 2014).

Ids are encoded in blocks of ``BLOCK_IDS`` that share only the frequency table. Within a block, id ``i``
is assigned to lane ``i % LANES``. A block stores each lane's 64-bit state followed by the interleaved
32-bit words, all little-endian. Each step is vectorized with NumPy across all lanes and blocks.
"""

import zlib
from typing import NamedTuple

import numpy as np

from fleetlake.llm.tasks import sizes_to_offsets
from fleetlake.llm.tokenizing import ID_TYPE

LANES = 16
BLOCK_IDS = 16_384
PRECISION_BITS = 20
TOTAL_FREQUENCY = 1 << PRECISION_BITS

_WORD, _STATE = np.dtype("<u4"), np.dtype("<u8")
_MIN_STATE = 1 << 31
_STATE_WORDS = 2 * LANES


class CorruptBlockError(ValueError):
    """Raised when a decoded block fails checksum validation."""


class EncodedBlocks(NamedTuple):
    """Concatenated encoded blocks, with each block's byte offset and the CRC-32 of its ids."""

    payload: bytes
    checkpoints: np.ndarray
    checksums: np.ndarray


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale positive ``counts`` to nonzero frequencies that sum to ``TOTAL_FREQUENCY``."""
    if len(counts) > TOTAL_FREQUENCY:
        raise ValueError(f"At most {TOTAL_FREQUENCY} distinct ids can be coded")
    remaining = TOTAL_FREQUENCY - len(counts)
    return 1 + np.diff(
        np.rint(sizes_to_offsets(counts) / max(counts.sum(), 1) * remaining)
    ).astype(np.int64)


class RansCodec:
    """rANS encoder and decoder for a static table of ``ids`` and their ``frequencies``."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        if frequencies.sum() != TOTAL_FREQUENCY:
            raise ValueError("The frequency table is incomplete")
        self._id_of_slot = np.repeat(
            ids.astype(np.min_scalar_type(ids.max())), frequencies
        )
        # An extra id pads the last block. It has probability 1, so encoding it leaves the state unchanged.
        self._filler = int(ids.max()) + 1
        self._frequency, self._first_slot = np.zeros(
            (2, self._filler + 1), dtype=_STATE
        )
        self._frequency[ids], self._first_slot[ids] = (
            frequencies,
            sizes_to_offsets(frequencies)[:-1],
        )
        self._frequency[self._filler] = TOTAL_FREQUENCY

    def encode(self, ids: np.ndarray) -> EncodedBlocks:
        """Encode a non-empty array of ids into blocks. Every id must be in the frequency table."""
        n_blocks, n_steps = _shape(len(ids))
        grid = np.full((n_blocks, n_steps, LANES), self._filler, dtype=ID_TYPE)
        grid.ravel()[: len(ids)] = ids
        states = np.full((n_blocks, LANES), _MIN_STATE, dtype=_STATE)
        # Reserve the first two rows of each block for the final states.
        words = np.empty((n_blocks, 2 + n_steps, LANES), _WORD)
        emit_mask = np.ones((n_blocks, 2 + n_steps, LANES), bool)
        for step in reversed(range(n_steps)):
            symbols = grid[:, step].astype(np.intp)
            frequency = self._frequency.take(symbols)
            needs_renorm = states >> (63 - PRECISION_BITS) >= frequency
            words[:, 2 + step], emit_mask[:, 2 + step] = states, needs_renorm
            quotient, remainder = np.divmod(
                np.where(needs_renorm, states >> 32, states), frequency
            )
            states = (
                (quotient << PRECISION_BITS)
                + remainder
                + self._first_slot.take(symbols)
            )
        words[:, :2] = states.view(_WORD).reshape(n_blocks, 2, LANES)
        checkpoints = (
            sizes_to_offsets(np.count_nonzero(emit_mask, axis=(1, 2)))[:-1]
            * _WORD.itemsize
        )
        return EncodedBlocks(
            words[emit_mask].tobytes(),
            checkpoints,
            _checksums(grid.ravel()[: len(ids)]),
        )

    def decode(self, encoded: EncodedBlocks, count: int) -> np.ndarray:
        """Decode ``count`` ids from the blocks at the given checkpoints, which may be any subset of the payload."""
        n_blocks, n_steps = _shape(count)
        words = np.frombuffer(
            encoded.payload, _WORD, len(encoded.payload) // _WORD.itemsize
        )
        starts = encoded.checkpoints[:, None] // _WORD.itemsize
        states = words.take(starts + np.arange(_STATE_WORDS), mode="clip").view(_STATE)
        last_read = starts + _STATE_WORDS - 1
        grid = np.empty((n_blocks, n_steps, LANES), dtype=ID_TYPE)
        for step in range(n_steps):
            slots = states & (TOTAL_FREQUENCY - 1)
            grid[:, step] = ids = self._id_of_slot.take(slots.view(np.int64)).astype(
                np.intp
            )
            states = (
                self._frequency.take(ids) * (states >> PRECISION_BITS)
                + slots
                - self._first_slot.take(ids)
            )
            needs_renorm = states < _MIN_STATE
            read_positions = last_read + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm,
                states << 32 | words.take(read_positions, mode="clip"),
                states,
            )
            last_read = read_positions[:, -1:]
        ids = grid.ravel()[:count]
        if (
            corrupt_offsets := encoded.checkpoints[_checksums(ids) != encoded.checksums]
        ).size:
            raise CorruptBlockError(
                f"Wrong checksum in the blocks at bytes {corrupt_offsets.tolist()}"
            )
        return ids


def _shape(count: int) -> tuple[int, int]:
    """Return the number of blocks needed for ``count`` ids and the number of steps in the longest block."""
    return -(-count // BLOCK_IDS), -(-min(count, BLOCK_IDS) // LANES)


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array(
        [
            zlib.crc32(ids[start : start + BLOCK_IDS])
            for start in range(0, len(ids), BLOCK_IDS)
        ]
    )
