"""An inverted index of short chunks that generates edit-similarity candidates with no false negatives.

A query is split into more chunks than the number of allowed edits, so any similar indexed text (host)
contains at least the surplus number of chunks unchanged. At least that many also have no more edits than
chunks on either side, which bounds their position shift (Li, Deng, Wang and Feng, 2011). This holds for
any split, so cut points are chosen to make chunks rare, especially mid-text, where shifts can be largest.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fleetlake.functions.arrays import concat_ranges
from fleetlake.llm.edit_distance import allowed_edits
from fleetlake.llm.tasks import sizes_to_offsets, character_codes, segment_positions

_SIZES = (3, 4, 5, 6)
_SIZE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(8)], np.uint64)
_SLOT_BITS = 15
_FIBONACCI_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Chunks per query beyond the allowed edits: a constant plus terms linear and quadratic in the edits, as chance matches
# grow with both. The surplus does not affect recall: a lower one gives rarer chunks but more pairs to verify.
_SURPLUS = 3
_EDITS_PER_SURPLUS = 17
_SQUARE_PER_SURPLUS = 6000
# Maximum distance of a cut point from its default position.
_DRIFT = 3
# Longer texts share too many chunks by chance.
_LONGEST = 2000
# Positions are bucketed into zones, and postings are read in whole rows. Both can only add false positives.
_ZONES, _ROW = 128, 16
_BATCH_CHUNKS = 1 << 14
_BATCH_MATCHES = 1 << 19
_BATCH_PAIRS = 1 << 13
_MOST_MATCHES = 1 << 22
# Bigrams are counted in buckets keyed by a one-byte hash.
_BIGRAM_CLASSES, _BIGRAM_MULTIPLIER = 256, 37
# Cost of indexing a character, counting a match and verifying a character, relative to one character of an all-pairs scan.
_INDEX_COST = 500
_MATCH_COST = 50
_VERIFY_COST = 400


class _Texts(NamedTuple):
    """Length-sorted texts. ``codes`` holds one byte per character, and ``stretches`` the 8-byte window at each position."""

    codes: np.ndarray
    stretches: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    allowed: np.ndarray
    chunks: np.ndarray

    @classmethod
    def of(cls, texts: list[str], min_similarity: float) -> "_Texts":
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = character_codes([*texts, " " * (8 + _DRIFT)])
        windows = np.ndarray(len(codes) - 7, "<u8", codes, strides=(1,))
        max_edits = allowed_edits(lengths, min_similarity)
        surplus = np.rint(
            _SURPLUS
            + max_edits / _EDITS_PER_SURPLUS
            + max_edits**2 / _SQUARE_PER_SURPLUS
        ).astype(np.int64)
        chunk_counts = np.clip(
            max_edits + surplus, -(-lengths // _SIZES[-1]), lengths // _SIZES[0]
        )
        return cls(
            codes,
            windows,
            sizes_to_offsets(lengths)[:-1],
            lengths,
            max_edits,
            chunk_counts,
        )

    def bigrams(self, texts: np.ndarray) -> np.ndarray:
        """Return a histogram of hashed bigrams for each text index in ``texts``."""

        def count_bigrams(start: int, length: int) -> np.ndarray:
            return np.bincount(
                buckets[start : start + length - 1], minlength=_BIGRAM_CLASSES
            )

        starts = self.starts[texts]
        lengths = self.lengths[texts]
        min_start = starts.min(initial=len(self.codes))
        codes = self.codes[min_start : (starts + lengths).max(initial=0)]
        buckets = codes[:-1] * _BIGRAM_MULTIPLIER + codes[1:]
        counts = map(count_bigrams, (starts - min_start).tolist(), lengths.tolist())
        return np.fromiter(
            counts, (np.min_scalar_type(self.lengths[-1]), _BIGRAM_CLASSES), len(texts)
        )


def _batch_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Batch the segments between ``offsets`` into index ranges of at most ``size`` items, excluding their last segment."""
    return pairwise(
        [
            *np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist(),
            len(offsets) - 1,
        ]
    )


def _hash_slots(windows: np.ndarray, sizes: int | np.ndarray) -> np.ndarray:
    hashes = windows & _SIZE_MASKS[sizes]
    hashes *= _FIBONACCI_MULTIPLIER
    hashes >>= 64 - _SLOT_BITS
    return hashes.view(np.int64)


def _default_cuts(number: int, lengths: np.ndarray, n_chunks: np.ndarray) -> np.ndarray:
    """Return the offsets after ``number`` chunks, with the outermost chunks up to half a character shorter than average."""
    curvature = np.minimum(
        n_chunks // 2,
        np.minimum(lengths - _SIZES[0] * n_chunks, _SIZES[-1] * n_chunks - lengths),
    )
    return (
        number
        * (
            lengths * n_chunks**2
            - curvature * (n_chunks - number) * (n_chunks - 2 * number)
        )
        // n_chunks**3
    )


def select_rare_chunk_sizes(queries: list[str], min_similarity: float) -> bytes:
    """Return chunk sizes that minimize chunk frequency for length-sorted queries, or empty bytes if any cannot be split."""
    _, windows, starts, lengths, max_edits, chunk_counts = _Texts.of(
        queries, min_similarity
    )
    if lengths[-1] > _LONGEST or (chunk_counts <= max_edits).any():
        return b""
    # The cost of a chunk is its frequency, with its size packed into the three lowest bits.
    costs = {
        size: np.bincount(_hash_slots(windows[::5], size), minlength=1 << _SLOT_BITS)
        * 8
        + size
        for size in _SIZES
    }
    drifts = np.arange(-_DRIFT, _DRIFT + 1)[:, None]
    unreachable = 1 << 60
    backpointers = []
    min_costs = np.where(drifts, unreachable, np.zeros_like(lengths))
    default_cuts = [np.zeros_like(lengths)]
    active_slices = [
        slice(first, None)
        for first in np.searchsorted(chunk_counts, np.arange(chunk_counts[-1]), "right")
    ]
    for chunk, active in enumerate(active_slices):
        end = _default_cuts(chunk + 1, lengths[active], chunk_counts[active])
        start = default_cuts[-1][-len(end) :]
        default_cuts.append(end.astype(np.int16))
        chunk_windows = windows[starts[active] + start + drifts]
        path_costs = np.full((len(drifts) + _SIZES[-1], len(start)), unreachable)
        for size in _SIZES:
            end_costs = path_costs[size : size + len(drifts)]
            np.minimum(
                end_costs,
                min_costs[:, active]
                + costs[size].take(_hash_slots(chunk_windows, size)),
                out=end_costs,
            )
        path_costs = np.take_along_axis(
            path_costs, end - start + _DRIFT + drifts, axis=0
        )
        backpointers.append(path_costs.astype(np.uint8) & 7)
        min_costs[:, active] = path_costs & ~7

    sizes = np.empty(chunk_counts.sum(), np.uint8)
    chunk_offsets = sizes_to_offsets(chunk_counts)[:-1]
    ends = lengths.copy()
    for chunk, active in reversed([*enumerate(active_slices)]):
        drift = ends[active] - default_cuts[chunk + 1]
        sizes[chunk_offsets[active] + chunk] = best_sizes = backpointers[chunk][
            drift + _DRIFT, np.arange(len(drift))
        ]
        ends[active] -= best_sizes
    return sizes.tobytes()


class _HostCounters:
    """Per-host match counters that use the smallest sufficient dtype to stay in the CPU cache."""

    def __init__(self, host_count: int):
        self._bytes = bytearray(host_count)
        self._bits = np.frombuffer(self._bytes, np.uint8)
        self._two = np.array(2, np.uint8)
        self._narrow, self._wide = (
            (np.empty(host_count, dtype), np.array(1, dtype))
            for dtype in (np.int16, np.int32)
        )

    def frequent(self, hosts: np.ndarray, min_count: int) -> list[int]:
        """Return the sorted ids that occur at least ``min_count`` times in ``hosts``."""
        if min_count <= 8:
            # Each match shifts a single bit left until the byte becomes zero. Unlike a counter, this never wraps around.
            self._bits.fill(256 >> min_count)
            np.multiply.at(self._bits, hosts.astype(np.intp), self._two)
        else:
            remaining, one = self._wide if len(hosts) >> 15 else self._narrow
            remaining.fill(min_count)
            np.subtract.at(remaining, hosts.astype(np.intp), one)
            np.greater_equal(remaining, one, out=self._bits.view(bool))
        frequent_ids, host = [], -1
        while (host := self._bytes.find(0, host + 1)) >= 0:
            frequent_ids.append(host)
        return frequent_ids


class _Postings:
    """Posting lists of host ids for the chunks at every position, sorted by chunk size, hash slot and zone."""

    def __init__(self, hosts: _Texts):
        self._hosts = hosts
        self._zone_width = -(-int(hosts.lengths[-1]) // _ZONES)
        self._zones = -(-int(hosts.lengths[-1]) // self._zone_width)
        self._bounds = np.zeros(
            (len(_SIZES), (self._zones + 1) << _SLOT_BITS), np.uint32
        )
        bounds = self._bounds.reshape(len(_SIZES), self._zones + 1, -1).swapaxes(0, 1)
        for zone, size_idx, _, slots in self._chunks():
            bounds[zone + 1, size_idx] = bounds[zone, size_idx] + np.bincount(
                slots, minlength=1 << _SLOT_BITS
            )
        bounds += (
            sizes_to_offsets(bounds[-1].ravel())[:-1]
            .reshape(bounds[0].shape)
            .astype(bounds.dtype)
        )
        self._rows = np.zeros(
            (bounds[-1, -1, -1] // _ROW + 1, _ROW),
            np.min_scalar_type(len(hosts.lengths)),
        )
        for zone, size_idx, chunk_hosts, slots in self._chunks():
            order = np.argsort(slots.astype(np.uint16), kind="stable")
            shifts = (
                bounds[zone, size_idx]
                - sizes_to_offsets(bounds[zone + 1, size_idx] - bounds[zone, size_idx])[
                    :-1
                ]
            )
            self._rows.ravel()[
                shifts.take(slots.take(order)) + np.arange(len(order))
            ] = chunk_hosts.take(order)
        # The bounds were built zone by zone, but a lookup reads two zones of one slot, so transpose for cache locality.
        for size_idx in range(len(_SIZES)):
            self._bounds[size_idx] = bounds[:, size_idx].T.ravel()

    def _chunks(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        hosts, width = self._hosts, self._zone_width
        host_ids = np.arange(
            len(hosts.lengths), dtype=np.min_scalar_type(len(hosts.lengths))
        )
        for zone in range(self._zones):
            counts = np.clip(hosts.lengths - zone * width, 0, width)
            chunk_hosts = np.repeat(host_ids, counts)
            windows = hosts.stretches[
                np.repeat(hosts.starts + zone * width, counts)
                + segment_positions(counts)
            ]
            for size_idx, size in enumerate(_SIZES):
                yield zone, size_idx, chunk_hosts, _hash_slots(windows, size)

    def matching_rows(self, queries: _Texts, sizes: np.ndarray) -> np.ndarray:
        """Return the first posting row and the row count for each query chunk, within its allowed position shift."""
        row_ranges = np.empty((2, len(sizes)), np.int32)
        chunk_offsets = sizes_to_offsets(queries.chunks)
        min_length_diff = np.maximum(
            self._hosts.lengths[0] - queries.lengths, -queries.allowed
        )
        max_length_diff = np.minimum(self._hosts.lengths[-1] - queries.lengths, 0)
        metadata = [
            queries.starts,
            queries.allowed,
            chunk_offsets[:-1],
            queries.chunks - 1,
            min_length_diff,
            max_length_diff,
        ]
        metadata = np.array(metadata, np.int32)
        for first, last in _batch_ranges(chunk_offsets, _BATCH_CHUNKS):
            chunk_counts = queries.chunks[first:last]
            batch = slice(chunk_offsets[first], chunk_offsets[last])
            start, max_edits, first_chunk, n_others, min_diff, max_diff = np.repeat(
                metadata[:, first:last], chunk_counts, axis=1
            )
            size = sizes[batch].astype(np.int64)
            n_before = np.arange(batch.start, batch.stop, dtype=np.int32) - first_chunk
            chunk_start = queries.starts[first] + sizes_to_offsets(size)[:-1]
            n_after = n_others - n_before
            position = chunk_start.astype(np.int32) - start
            low = position + np.maximum(
                np.maximum(-n_before, min_diff - n_after),
                (min_diff - max_edits + 1) >> 1,
            )
            high = position + np.minimum(
                np.minimum(n_before, max_diff + n_after), (max_diff + max_edits) >> 1
            )
            zones = np.clip(
                [low // self._zone_width, high // self._zone_width + 1], 0, self._zones
            )
            key = _hash_slots(queries.stretches[chunk_start], size) + (
                (size - _SIZES[0]) << _SLOT_BITS
            )
            begin, end = self._bounds.take(key * (self._zones + 1) + zones)
            row_ranges[0, batch] = first_row = begin // _ROW
            row_ranges[1, batch] = ((end + _ROW - 1) // _ROW - first_row) * (
                (begin < end) & (min_diff <= max_diff)
            )
        return row_ranges

    def frequent_hosts(
        self,
        queries: _Texts,
        row_starts: np.ndarray,
        counts: np.ndarray,
        match_counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of query and host ids where the host's count in ``matching_rows`` reaches the query's surplus."""
        host_count = len(self._hosts.lengths)
        counters = _HostCounters(host_count)
        min_matches = (queries.chunks - queries.allowed).tolist()
        pairs = []
        for query, hosts in enumerate(
            self._hosts_in(
                row_starts,
                counts,
                sizes_to_offsets(queries.chunks),
                sizes_to_offsets(match_counts),
            )
        ):
            if len(hosts) >= min_matches[query]:
                pairs += [
                    query * host_count + host
                    for host in counters.frequent(hosts, min_matches[query])
                ]
            if len(pairs) >= _BATCH_PAIRS:
                yield np.divmod(pairs, host_count)
                pairs = []
        if pairs:
            yield np.divmod(pairs, host_count)

    def _hosts_in(
        self,
        row_starts: np.ndarray,
        counts: np.ndarray,
        chunk_offsets: np.ndarray,
        match_offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """For each query, yield the concatenated host ids from the ``matching_rows`` of its chunks."""
        for first, last in _batch_ranges(match_offsets, _BATCH_MATCHES):
            batch = slice(chunk_offsets[first], chunk_offsets[last])
            hosts = self._rows.take(
                concat_ranges(row_starts[batch], counts[batch])[0], axis=0
            ).ravel()
            for start, end in pairwise(
                (match_offsets[first : last + 1] - match_offsets[first]).tolist()
            ):
                yield hosts[start:end]


class ChunkIndex:
    """An index over length-sorted ``hosts`` and their ``groups``. Postings are built lazily, when cheaper than a scan."""

    def __init__(self, hosts: list[str], groups: np.ndarray, min_similarity: float):
        self._hosts = _Texts.of(hosts, min_similarity)
        self._groups = groups
        self._min_similarity = min_similarity
        self._postings: _Postings | None = None

    def shortlist(
        self, queries: list[str], groups: np.ndarray, cuts: bytes
    ) -> np.ndarray | None:
        """Return candidate pairs as one row of host ids and one row of query ids.

        The candidates include every similar cross-group pair whose host is no longer than its query.
        ``cuts`` is the result of ``select_rare_chunk_sizes`` for the queries. Returns None if an
        all-pairs scan is cheaper, for example when there are few texts or they share a template.
        """
        pairs = (
            self._pairs(_Texts.of(queries, self._min_similarity), groups, cuts)
            if cuts
            else None
        )
        if pairs is None:
            # Free memory for the all-pairs scan.
            self._postings = None
        return pairs

    @cached_property
    def _bigrams(self) -> np.ndarray:
        return self._hosts.bigrams(np.arange(len(self._groups)))

    def _pairs(
        self, queries: _Texts, groups: np.ndarray, cuts: bytes
    ) -> np.ndarray | None:
        lengths = self._hosts.lengths
        min_lengths = queries.lengths - queries.allowed
        first = np.searchsorted(lengths, min_lengths)
        last = np.searchsorted(lengths, queries.lengths, "right")
        scan_cost = (last - first) @ queries.lengths
        if not self._postings and lengths.sum() * _INDEX_COST > scan_cost:
            return None
        self._postings = self._postings or _Postings(self._hosts)
        row_starts, counts = self._postings.matching_rows(
            queries, np.frombuffer(cuts, np.uint8)
        )
        match_counts = (
            np.add.reduceat(
                counts, sizes_to_offsets(queries.chunks)[:-1], dtype=np.int64
            )
            * _ROW
        )
        if (
            match_counts.sum() * _MATCH_COST > scan_cost
            or match_counts.max() > _MOST_MATCHES
        ):
            return None

        candidates = [np.empty((2, 0), np.int64)]
        verify_cost = 0
        for query, host in self._postings.frequent_hosts(
            queries, row_starts, counts, match_counts
        ):
            is_eligible = (
                (first[query] <= host)
                & (host < last[query])
                & (self._groups[host] != groups[query])
            )
            query = query[is_eligible]
            host = host[is_eligible]
            # A text that repeats a word matches many others but lacks most of their bigrams. An edit changes at most two.
            unique_queries, inverse = np.unique(query, return_inverse=True)
            overlap = np.minimum(
                self._bigrams[host], queries.bigrams(unique_queries)[inverse]
            ).sum(axis=1, dtype=np.uint16)
            candidates.append(
                np.array([host, query])[
                    :,
                    overlap >= queries.lengths[query] - 1 - 2 * queries.allowed[query],
                ]
            )
            verify_cost += queries.lengths[candidates[-1][1]].sum() * _VERIFY_COST
            if verify_cost > scan_cost:
                return None
        return np.concatenate(candidates, axis=1)
