"""Edit-distance similarity join that avoids computing the distance for every pair of texts.

Candidate pairs are pruned only by lower bounds on their distance, each tighter and more expensive than
the last: the length difference, the number of short chunks (q-grams) of one text missing from the other,
and the edits needed to match longer segments (pieces). In a pair, the shorter text is the host (indexed
side) and the longer one is the guest (probe side). A set of pairs is stored as a bit matrix with one row
per guest and one column per host.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial, reduce
from operator import iadd, iand, ilshift, ior, ixor

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fleetlake.llm.bit_rows import (
    ALL_BITS,
    WORD_BITS,
    BitCounts,
    prefix_masks,
    missing_key_masks,
    iter_set_bits,
)
from fleetlake.llm.edit_distance import allowed_edits, are_similar
from fleetlake.llm.tasks import sizes_to_offsets, character_codes

_HOSTS = 4096
_HOST_CHARS = 1 << 21
_GUESTS = 16384
_LANES = 8192
# Number of bit matrix words processed per batch when counting chunks, sized to fit in the CPU cache.
_CACHED_WORDS = 16384
# Maximum length ratio between hosts in the same block, which keeps the lower bounds tight.
_HOST_SPREAD = 1.1
# Maps a minimum number of allowed edits to (chunk sizes, stride between chunk start positions).
# Allowing more edits causes more chance matches, so the missing chunks must be selected more carefully.
_CHUNKINGS = {
    0: ((3,), 3),
    56: ((4,), 2),
    170: ((2, 4), 2),
    250: ((3, 4), 1),
    420: ((3, 4, 5), 1),
}
# Number of sections spanning the allowed edits, and minimum chunks per section. A section's chunks share one window.
_SECTIONS, _SECTION_CHUNKS = 6, 4
_SLOT_BITS, _HASHED_AT_ONCE = 14, 1 << 16
_FIBONACCI_MULTIPLIER = 2_654_435_761
_PIECE, _CODES, _CACHED_PIECES = 64, 64, 256


@dataclass(frozen=True)
class _Texts:
    """Texts stored as slices of ``codes``, one byte per character. Code collisions only loosen the lower bounds."""

    codes: np.ndarray
    chunk_slots: Callable[[int], np.ndarray]
    starts: np.ndarray
    lengths: np.ndarray
    allowed: np.ndarray

    @classmethod
    def of(cls, texts: list[str], min_similarity: float) -> "_Texts":
        lengths = np.array([len(text) for text in texts])
        return cls._of_codes(
            character_codes(texts), lengths, allowed_edits(lengths, min_similarity)
        )

    @classmethod
    def _of_codes(
        cls, codes: np.ndarray, lengths: np.ndarray, allowed: np.ndarray
    ) -> "_Texts":
        bounds = sizes_to_offsets(lengths)
        return cls(
            codes,
            cache(partial(_chunk_hashes, codes, bounds)),
            bounds[:-1],
            lengths,
            allowed,
        )

    def alone(self, indices: np.ndarray) -> "_Texts":
        """Select texts by ascending ``indices``, trimming ``codes`` so that texts outside their range are not hashed."""
        span = self[indices[0] : indices[-1] + 1]
        codes = self.codes[span.starts[0] : span.starts[-1] + span.lengths[-1]]
        return self._of_codes(codes, span.lengths, span.allowed)[indices - indices[0]]

    def __getitem__(self, index: slice | np.ndarray) -> "_Texts":
        return replace(
            self,
            starts=self.starts[index],
            lengths=self.lengths[index],
            allowed=self.allowed[index],
        )

    def __len__(self) -> int:
        return len(self.starts)

    def slots(self, offsets: np.ndarray, size: int) -> np.ndarray:
        """Return the hash slot of the chunk at each offset from each text's midpoint, or 0 if there is no chunk."""
        positions = offsets[:, None] + (self.starts + self.lengths // 2)
        return self.chunk_slots(size).take(
            np.clip(
                positions,
                self.starts - 1,
                self.starts + self.lengths - 1,
                out=positions,
            )
        )


def _chunk_hashes(codes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size`` characters starting at each position, using 0 where fewer remain in the text."""
    slots = np.empty(len(codes), np.uint16)
    for start in range(0, len(codes), _HASHED_AT_ONCE):
        hashes = np.zeros(min(_HASHED_AT_ONCE, len(codes) - start), np.uint32)
        for shifted_codes in (
            codes[start + offset :][: len(hashes)] for offset in range(size)
        ):
            hashes[: len(shifted_codes)] += shifted_codes
            hashes *= _FIBONACCI_MULTIPLIER
        slots[start : start + len(hashes)] = (hashes >> 32 - _SLOT_BITS) + 1
    slots[np.maximum(bounds[1:] - np.arange(1, size)[:, None], bounds[:-1])] = 0
    return slots


def find_spanning_edges(
    texts: list[str],
    groups: np.ndarray,
    host_count: int,
    first_guest: int,
    min_similarity: float,
    candidate_pairs: np.ndarray | None = None,
) -> Iterator[tuple[int, int]]:
    """Merge the ``groups`` of all similar pairs in place, yielding one edge per merge.

    Texts must be non-empty and sorted by length. Each of the first ``host_count`` texts is paired with all
    later texts from ``first_guest`` onwards. Pass ``candidate_pairs`` from a ``ChunkIndex`` to avoid a full scan.
    """
    if candidate_pairs is None:
        encoded = _Texts.of(texts, min_similarity)
        batches = _generate_candidates(encoded, groups, host_count, first_guest)
    else:
        pairs = candidate_pairs + [[0], [first_guest]]
        pair_counts = np.bincount(pairs.ravel(), minlength=len(texts)).tolist()
        encoded = _Texts.of(
            [text if count else "" for text, count in zip(texts, pair_counts)],
            min_similarity,
        )
        batches = _batch_pairs(encoded, groups, *pairs)
    for hosts, guests in batches:
        unique_hosts, inverse = np.unique(hosts, return_inverse=True)
        passed = _with_fitting_pieces(
            _piece_masks(encoded[unique_hosts]),
            inverse,
            encoded.lengths[hosts],
            encoded[guests],
        )
        for host, guest in zip(hosts[passed].tolist(), guests[passed].tolist()):
            if groups[host] != groups[guest] and are_similar(
                texts[host], texts[guest], min_similarity
            ):
                yield groups[guest], groups[host]
                groups[groups == groups[guest]] = groups[host]


def _batch_pairs(
    texts: _Texts, groups: np.ndarray, hosts: np.ndarray, guests: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs, sorted by host, where the host precedes the guest and their ``groups`` still differ."""
    pending = np.flatnonzero(hosts < guests)
    pending = pending[np.argsort(hosts[pending])]
    while pending.size:
        batch = pending[:_LANES]
        host_ranks = np.cumsum(np.diff(hosts[batch], prepend=hosts[batch[0]]) > 0)
        batch = batch[host_ranks * texts.lengths[hosts[batch]] <= _HOST_CHARS]
        pending = pending[len(batch) :]
        unmerged = batch[groups[hosts[batch]] != groups[guests[batch]]]
        if unmerged.size:
            yield hosts[unmerged], guests[unmerged]


def _generate_candidates(
    texts: _Texts, groups: np.ndarray, host_count: int, first_guest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs that pass the length and chunk count filters and whose ``groups`` still differ."""
    for hosts, guests in _block_by_length(texts, host_count, first_guest):
        pairs = _eligible_pairs(texts, groups, hosts, guests)
        has_hosts = pairs.any(axis=1)
        if not has_hosts.any():
            continue
        pairs = pairs[has_hosts]
        guests = guests[has_hosts]
        for guest, host in iter_set_bits(
            pairs & _filter_by_chunk_count(texts.alone(hosts), texts.alone(guests)),
            _LANES,
        ):
            is_unmerged = groups[hosts[host]] != groups[guests[guest]]
            if is_unmerged.any():
                yield hosts[host[is_unmerged]], guests[guest[is_unmerged]]


def _block_by_length(
    texts: _Texts, host_count: int, first_guest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of host and guest indices that cover every pair close enough in length to be similar."""
    start = 0
    lengths = texts.lengths
    min_host_lengths = texts.lengths - texts.allowed
    while start < host_count:
        max_hosts = min(_HOSTS, max(1, _HOST_CHARS // lengths[start]))
        end = min(
            host_count,
            start + max_hosts,
            np.searchsorted(lengths, int(lengths[start] * _HOST_SPREAD), "right"),
        )
        guests = np.arange(
            max(first_guest, start + 1),
            np.searchsorted(min_host_lengths, lengths[end - 1], "right"),
        )
        for offset in range(0, len(guests), _GUESTS):
            yield np.arange(start, end), guests[offset : offset + _GUESTS]
        start = end


def _eligible_pairs(
    texts: _Texts, groups: np.ndarray, hosts: np.ndarray, guests: np.ndarray
) -> np.ndarray:
    """Return a bit matrix of the pairs whose host is in a different group, is long enough and precedes the guest."""
    group_ids, inverse = np.unique(
        groups[np.concatenate([hosts, guests])], return_inverse=True
    )
    different_group = missing_key_masks(
        inverse[None, : len(hosts)], len(group_ids)
    ).take(inverse[len(hosts) :], axis=0)
    n_too_short = np.searchsorted(
        texts.lengths[hosts], texts.lengths[guests] - texts.allowed[guests]
    )
    return (
        different_group
        & ~prefix_masks(n_too_short, len(hosts))
        & prefix_masks(guests - hosts[0], len(hosts))
    )


class _MissingChunkCounts:
    """Per-pair counts of non-overlapping guest chunks missing from the host, selected greedily from the right."""

    def __init__(self, shape: tuple[int, int], spans: list[int]):
        """``spans`` holds the chunk sizes, measured in steps, in ascending order."""
        self.counts = BitCounts(shape)
        self._spans = spans
        # Entry i masks the pairs that selected no chunk in the last i + 1 steps.
        self._have_room = [np.full(shape, ALL_BITS) for _ in range(spans[-1] - 1)]

    def scan(self, missing_masks: list[np.ndarray], slots: np.ndarray) -> None:
        """Advance by a multiple of the smallest chunk size, given the guests' ``slots`` for each step and size."""
        for step_group in slots.reshape(-1, self._spans[0], *slots.shape[1:]):
            # At most one selected chunk starts in each group of steps, so one increment per group is enough.
            self.counts.add(
                reduce(
                    ior,
                    (
                        self._take(missing_masks, step_slots)
                        for step_slots in step_group
                    ),
                )
            )

    def _take(
        self, missing_masks: list[np.ndarray], step_slots: np.ndarray
    ) -> np.ndarray:
        missing = [
            table.take(slots, axis=0) for table, slots in zip(missing_masks, step_slots)
        ]
        for span, pairs in zip(self._spans, missing):
            if span > 1:
                pairs &= self._have_room[span - 2]
        selected = reduce(ior, missing)
        if self._have_room:
            unselected = np.invert(selected, out=self._have_room.pop())
            self._have_room = [
                unselected,
                *(iand(pairs, unselected) for pairs in self._have_room),
            ]
        return selected


def _filter_by_chunk_count(hosts: _Texts, guests: _Texts) -> np.ndarray:
    """Return a bit matrix of the pairs whose count of guest chunks missing from the host is within the allowed edits.

    Counted chunks do not overlap, so each edit affects at most one. Relative to the text's midpoint, unaffected
    chunks shift by at most half a position per edit, so the search is limited to that window.
    """
    max_length = int(guests.lengths.max())
    max_edits = int(guests.allowed.max())
    sizes, step = _CHUNKINGS[max(edits for edits in _CHUNKINGS if edits <= max_edits)]
    max_shift = (max_edits + 1) // 2
    section_size = sizes[0] * max(_SECTION_CHUNKS, max_edits // (sizes[0] * _SECTIONS))
    n_words = -(-len(hosts) // WORD_BITS)
    batches = [
        slice(start, start + _CACHED_WORDS // n_words)
        for start in range(0, len(guests), _CACHED_WORDS // n_words)
    ]
    counters = [
        _MissingChunkCounts(
            (len(guests[batch]), n_words), [size // step for size in sizes]
        )
        for batch in batches
    ]
    windows, width = [np.empty((0, len(hosts)), np.uint16)] * len(
        sizes
    ), section_size - step + 2 * max_shift + 1
    for start in reversed(
        range(
            -(max_length // 2),
            max_length - max_length // 2 - sizes[0] + 1,
            section_size,
        )
    ):
        offsets = np.arange(start, start + section_size, step)[::-1]
        # Consecutive windows overlap in all but one section.
        new_offsets = (
            start - max_shift + np.arange(section_size if len(windows[0]) else width)
        )
        windows = [
            np.concatenate([hosts.slots(new_offsets, size), prev])[:width]
            for size, prev in zip(sizes, windows)
        ]
        missing_masks = [
            missing_key_masks(window, (1 << _SLOT_BITS) + 1) for window in windows
        ]
        for table in missing_masks:
            table[0] = 0
        slots = np.stack(
            [guests.slots(offsets, size) for size in sizes], axis=1, dtype=np.intp
        )
        for batch, counter in zip(batches, counters):
            counter.scan(missing_masks, slots[..., batch])
    return np.concatenate(
        [
            counter.counts.at_most(guests.allowed[batch])
            for batch, counter in zip(batches, counters)
        ]
    )


def _piece_masks(hosts: _Texts) -> np.ndarray:
    """Build a bitmask of matching positions for each piece, host and code. Positions past the end match any code."""
    pieces = np.arange(-(-hosts.lengths.max() // _PIECE))[:, None]
    masks = np.zeros((len(pieces), len(hosts), _CODES), np.uint64)
    starts = (hosts.starts + pieces * _PIECE).ravel()
    row_offsets = np.arange(0, masks.size, _CODES)
    bits = np.uint64(1) << np.arange(_PIECE, dtype=np.uint64)
    for batch_start in range(0, len(row_offsets), _CACHED_PIECES):
        batch = slice(batch_start, batch_start + _CACHED_PIECES)
        codes = hosts.codes.take(starts[batch, None] + np.arange(_PIECE), mode="clip")
        flat_indices = row_offsets[batch, None] + (codes & (_CODES - 1))
        np.add.at(masks.ravel(), flat_indices.ravel(), np.tile(bits, len(flat_indices)))
    piece_lengths = np.clip(hosts.lengths - pieces * _PIECE, 0, _PIECE).astype(
        np.uint64
    )
    masks |= np.where(piece_lengths < _PIECE, ALL_BITS << piece_lengths, np.uint64(0))[
        :, :, None
    ]
    return masks


def _with_fitting_pieces(
    masks: np.ndarray, hosts: np.ndarray, host_lengths: np.ndarray, guests: _Texts
) -> np.ndarray:
    """Return indices of pairs whose host pieces, each best aligned to the guest, total at most the allowed edits."""
    pairs = np.arange(len(hosts))
    edit_budget = guests.allowed.copy()
    next_piece = 0
    starts = guests.starts - (guests.allowed - guests.lengths + host_lengths) // 2
    while pairs.size and next_piece < len(masks):
        pieces = np.arange(
            next_piece, min(len(masks), next_piece + max(1, _LANES // 2 // pairs.size))
        )[:, None]
        row_offsets = (pieces * masks.shape[1] + hosts[pairs]) * masks.shape[2]
        width = _PIECE + int(guests.allowed[pairs].max())
        edits = _min_substring_distances(
            masks.ravel(),
            row_offsets,
            guests.codes,
            starts[pairs] + pieces * _PIECE,
            width,
        )
        edit_budget[pairs] -= edits.sum(axis=0, dtype=np.int64)
        pairs = pairs[edit_budget[pairs] >= 0]
        next_piece = next_piece + len(pieces)
    return pairs


def _min_substring_distances(
    masks: np.ndarray,
    row_offsets: np.ndarray,
    codes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return each piece's minimum edit distance to any substring of the ``width`` codes from its start (Myers, 1999)."""
    v_pos = np.full(row_offsets.shape, ALL_BITS)
    v_neg = np.zeros(row_offsets.shape, np.uint64)
    min_distances = np.full(row_offsets.shape, _PIECE, np.uint8)
    for column in _iter_code_columns(codes, starts, width):
        # Update in place where possible to keep the working set within the CPU cache.
        eq = ior(masks.take(row_offsets + column), v_neg)
        diag_zero = ior(ixor(iadd(eq & v_pos, v_pos), v_pos), eq)
        h_pos = ior(v_neg, np.invert(np.bitwise_or(diag_zero, v_pos, out=eq), out=eq))
        h_pos = ilshift(h_pos, 1)
        h_neg = ilshift(iand(v_pos, diag_zero), 1)
        v_pos = ior(h_neg, np.invert(np.bitwise_or(diag_zero, h_pos, out=eq), out=eq))
        v_neg = iand(h_pos, diag_zero)
        np.minimum(
            min_distances,
            np.bitwise_count(v_pos) - np.bitwise_count(v_neg),
            out=min_distances,
        )
    return min_distances


def _iter_code_columns(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the codes at ``starts + i`` for each ``i`` below ``width``, clipping out-of-range positions."""
    for offset in range(0, width, _PIECE):
        size = min(_PIECE, width - offset)
        windows = np.empty((*starts.shape, size), np.uint8)
        in_bounds = (starts + offset >= 0) & (starts + offset + size <= len(codes))
        if in_bounds.any():
            windows[in_bounds] = sliding_window_view(codes, size)[
                starts[in_bounds] + offset
            ]
        windows[~in_bounds] = codes.take(
            starts[~in_bounds][:, None] + np.arange(offset, offset + size), mode="clip"
        )
        windows &= _CODES - 1
        yield from np.moveaxis(windows, -1, 0)
