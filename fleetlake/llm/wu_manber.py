"""Word-level multi-pattern matching with the Wu-Manber algorithm (Wu and Manber, 1994)."""

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Shift table entries per phrase, sized to keep hash collisions between blocks rare.
_SHIFTS_PER_PHRASE = 16


class PhraseSearch:
    """Finds all occurrences of ``phrases``, which must be distinct and have single spaces between words.

    The shortest phrase limits the maximum shift, so phrases are grouped by similar length and each
    group is searched separately. This keeps a short phrase from slowing down the search for the rest.
    """

    def __init__(self, phrases: pa.Array):
        lengths = pc.count_substring(phrases, " ").to_numpy() + 1
        groups = np.log2(lengths).astype(int)
        self._tables = [
            _SearchTables(phrases, lengths, np.flatnonzero(groups == group))
            for group in np.unique(groups)
        ]

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the phrase index, start word index and exclusive end word index of each match."""
        for tables in self._tables:
            yield from tables.occurrences(words)


class _SearchTables:
    """Shift table and hash buckets for the phrases at ``phrase_indices``.

    A window as long as the shortest phrase slides over the text. The hash of its suffix block gives
    the distance it can shift without skipping a match. When the shift is zero, the suffix and prefix
    hashes select the candidate phrases to verify against the text.
    """

    def __init__(
        self, phrases: pa.Array, lengths: np.ndarray, phrase_indices: np.ndarray
    ):
        self._phrases, self._lengths = phrases, lengths
        self._window = min(int(lengths[phrase_indices].min()), 255)
        self._block = min(self._window // 4 + 1, 3)
        num_blocks = self._window - self._block + 1
        self._shifts = bytearray([num_blocks]) * (
            _SHIFTS_PER_PHRASE * max(len(phrase_indices), 4096)
        )
        keys = np.empty(len(phrase_indices), dtype=np.int64)
        for row, phrase_index in enumerate(phrase_indices):
            words = phrases[phrase_index].as_py().split(b" ")
            hashes = [
                crc32(b" ".join(words[start : start + self._block]))
                for start in range(num_blocks)
            ]
            for shift, block_hash in enumerate(reversed(hashes)):
                slot = block_hash % len(self._shifts)
                self._shifts[slot] = min(self._shifts[slot], shift)
            keys[row] = _bucket_key(hashes[-1], hashes[0])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._numbers = phrase_indices[order]

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        shifts = self._shifts
        table_size = len(self._shifts)
        block_size = self._block
        end = self._window
        while end <= len(words):
            suffix_hash = crc32(b" ".join(words[end - block_size : end]))
            if shift := shifts[suffix_hash % table_size]:
                end += shift
                continue
            start = end - self._window
            key = _bucket_key(
                suffix_hash, crc32(b" ".join(words[start : start + block_size]))
            )
            for phrase_index in self._numbers[
                self._keys.searchsorted(key) : self._keys.searchsorted(key, "right")
            ]:
                stop = start + int(self._lengths[phrase_index])
                if b" ".join(words[start:stop]) == self._phrases[phrase_index].as_py():
                    yield int(phrase_index), start, stop
            end += 1


def _bucket_key(suffix_hash: int, prefix_hash: int) -> int:
    return suffix_hash << 31 | prefix_hash >> 1
