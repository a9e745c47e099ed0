"""Line normalization and SimHash fingerprinting.

A line's features are its distinct eight-byte shingles that start a word or continue a long one.
The fingerprint consists of 32-bit blocks. As in a sparse random projection, each block is computed from
a random quarter of the features, so an edit has a good chance of leaving a whole block unchanged.

Short lines have too few features for random sampling. Their blocks come in triples, computed from the first
half, the two outer quarters and the last half of the line, so any single local edit leaves one unchanged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlake.llm.simhash import majority_bits
from fleetlake.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    segment_positions,
    translate_bytes,
)

BLOCK_BITS = 32

_SPACE = ord(" ")
_PUNCTUATION_TO_SPACES = bytes(
    value if value > 0x7F or chr(value).isalnum() else _SPACE for value in range(256)
)
# UTF-8 lead bytes from this value up cover the scripts written without spaces. Each such character starts a word.
_MIN_THREE_BYTE_LEAD = 0xE0
_FEATURE_BYTES, _FEATURE_BITS = 8, 40
# Each feature hashes to a sampling key from 0 to 255. These inclusive thresholds sample 50% and 25% of the features.
_SPARSE_LOTS = (127, 63)
# Minimum sample size. Below it, unrelated lines would collide on a block, so a higher sampling rate is used.
_QUORUM = 4
# Short lines are binned into size classes by feature count, with this growth factor and maximum class.
# All lines in a class use the same sample size: this fraction of the feature count of its shortest line.
_CLASS_GROWTH = 1.5
_LAST_CLASS = 8
_VOTING_SHARE = 0.6
_GOLDEN_SECTION = 0.618


def normalize_lines(lines: pa.Array) -> pa.Array:
    """Lowercase each line, collapse runs of ASCII whitespace and punctuation to one space, and trim."""
    data, offsets = flatten_bytes(pc.utf8_lower(lines))
    without_punctuation = to_binary_array(
        translate_bytes(data, _PUNCTUATION_TO_SPACES), offsets
    ).view(pa.string())
    data, offsets = flatten_bytes(pc.ascii_trim(without_punctuation, " "))
    extra_spaces = np.flatnonzero((data[:-1] == _SPACE) & (data[1:] == _SPACE))
    return to_binary_array(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    ).view(pa.string())


def compute_fingerprints(
    lines: pa.Array, num_blocks: int, max_digit_ratio: float
) -> np.ndarray:
    """Return a row of ``num_blocks`` uint32 values per line. Lines must be normalized and non-empty.

    Digits are masked when they make up at most ``max_digit_ratio`` of a line, so lines that
    differ only in a date or a counter are guaranteed to share a bucket.
    """
    data, offsets = flatten_bytes(lines)
    counts, features = _extract_features(
        _mask_digits(data, offsets, max_digit_ratio), offsets
    )
    fingerprints = _vote_by_sampling(
        *_deduplicate_features(counts, features), num_blocks
    )
    for block in range(num_blocks):
        short_lines, bits = _vote_by_position(counts, features, block)
        fingerprints[short_lines, block] = bits
    return fingerprints


def _vote_by_sampling(
    counts: np.ndarray, features: np.ndarray, num_blocks: int
) -> np.ndarray:
    starts = sizes_to_offsets(counts)[:-1]
    result = np.empty((len(counts), num_blocks), dtype=np.uint32)
    for block in range(num_blocks):
        hashes = _hash_for_block(block, features)
        sample_keys = (hashes >> 56).astype(np.uint8)
        sizes = counts
        cutoffs = np.full(len(counts), 255, dtype=np.uint8)
        for cutoff in _SPARSE_LOTS:
            new_sizes = np.add.reduceat(sample_keys <= cutoff, starts, dtype=np.int64)
            sizes = np.where(new_sizes < _QUORUM, sizes, new_sizes)
            cutoffs = np.where(new_sizes < _QUORUM, cutoffs, cutoff)
        result[:, block] = majority_bits(
            hashes.astype(np.uint32).compress(
                sample_keys <= np.repeat(cutoffs, counts)
            ),
            sizes,
        )
    return result


def _vote_by_position(
    counts: np.ndarray, features: np.ndarray, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and block bits of short lines. Class boundaries shift per triple, as an edit may cross one."""
    triple_index, suffix_halves = divmod(block, 3)
    shift = triple_index * _GOLDEN_SECTION % 1
    size_classes = np.floor(np.emath.logn(_CLASS_GROWTH, counts) + shift)
    sample_sizes = np.maximum(
        np.rint(_VOTING_SHARE * _CLASS_GROWTH ** (size_classes - shift)).astype(int),
        _QUORUM,
    )
    short_lines = np.flatnonzero(
        (size_classes <= _LAST_CLASS) & (sample_sizes < counts)
    )
    starts = sizes_to_offsets(counts)[short_lines]
    counts = counts[short_lines]
    sample_sizes = sample_sizes[short_lines]
    positions = segment_positions(sample_sizes)
    is_suffix = positions >= np.repeat(
        sample_sizes - sample_sizes * suffix_halves // 2, sample_sizes
    )
    sampled = features[
        np.repeat(starts, sample_sizes)
        + positions
        + is_suffix * np.repeat(counts - sample_sizes, sample_sizes)
    ]
    return short_lines, majority_bits(
        _hash_for_block(block, sampled).astype(np.uint32), sample_sizes
    )


def _hash_for_block(block: int, features: np.ndarray) -> np.ndarray:
    return _splitmix64(features + np.uint64((block + 1) << _FEATURE_BITS))


def _mask_digits(
    data: np.ndarray, offsets: np.ndarray, max_digit_ratio: float
) -> np.ndarray:
    """Return a copy with digits masked in lines within ``max_digit_ratio``, padded to read one feature past the end."""
    digits = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    counts = np.diff(np.searchsorted(digits, offsets))
    padded = np.pad(data, (0, _FEATURE_BYTES))
    padded[digits[np.repeat(counts <= max_digit_ratio * np.diff(offsets), counts)]] = (
        ord("0")
    )
    return padded


def _extract_features(
    padded: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature count of each line and all feature hashes in text order."""
    size = offsets[-1]
    is_start = padded[: size + 1] >= _MIN_THREE_BYTE_LEAD
    is_start[1:] |= padded[:size] == _SPACE
    is_start[offsets] = True
    word_starts = np.flatnonzero(is_start)
    long_words = np.flatnonzero(np.diff(word_starts) > _FEATURE_BYTES + 1)
    extra_counts = (
        word_starts[long_words + 1] - word_starts[long_words] - 2
    ) // _FEATURE_BYTES
    is_start[
        np.repeat(word_starts[long_words], extra_counts)
        + (segment_positions(extra_counts) + 1) * _FEATURE_BYTES
    ] = True

    starts = np.flatnonzero(is_start[:-1])
    counts = np.diff(np.searchsorted(starts, offsets))
    overrun_bytes = np.maximum(
        starts + _FEATURE_BYTES - np.repeat(offsets[1:], counts), 0
    ).view(np.uint64)
    shingles = np.ndarray(size, "<u8", padded, strides=(1,))[starts] << (
        8 * overrun_bytes
    )
    return counts, _splitmix64(shingles) >> (64 - _FEATURE_BITS)


def _deduplicate_features(
    counts: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate features within each line and return the updated counts and features."""
    keys = np.sort(
        np.repeat(np.arange(len(counts), dtype=np.uint64) << _FEATURE_BITS, counts)
        | features
    )
    keys = np.delete(keys, np.flatnonzero(keys[1:] == keys[:-1]))
    return np.bincount((keys >> _FEATURE_BITS).view(np.int64)), keys & (
        (1 << _FEATURE_BITS) - 1
    )


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer (Steele, Lea and Flood, 2014)."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
