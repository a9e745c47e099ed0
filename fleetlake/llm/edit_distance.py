"""Levenshtein distance and similarity checks for lines of text."""

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np

_ANCHOR_CHARS = 12
_COLUMN_BATCH_SIZE = 32


def allowed_edits(
    max_length: int | np.ndarray, min_similarity: float
) -> np.int64 | np.ndarray:
    """Return the maximum edit distance that satisfies ``min_similarity``, given the length of the longer line."""
    return np.int64((1 - min_similarity) * max_length + 1e-9)


def are_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether the Levenshtein similarity, ``1 - distance / max_length``, is at least ``min_similarity``."""
    max_edits = int(allowed_edits(max(len(left), len(right)), min_similarity))
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_affixes(left, right)
    if _distance_upper_bound(left, right, max_edits) <= max_edits:
        return True
    return all(bound <= max_edits for bound in _distance_lower_bounds(left, right))


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance."""
    return max(_distance_lower_bounds(left, right))


def _distance_lower_bounds(left: str, right: str) -> Iterator[int]:
    """Yield non-decreasing lower bounds on the edit distance, ending with the exact distance.

    The bounds lie on the diagonal through the last cell of the dynamic programming matrix. Each column
    is stored as two bit vectors (Myers, 1999).
    """
    right, left = sorted((left, right), key=len)
    yield len(left) - len(right)
    char_masks = dict.fromkeys(left + right, 0)
    for position, character in enumerate(left):
        char_masks[character] |= 1 << position
    column_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = column_mask, 0
    for start in range(0, len(right), _COLUMN_BATCH_SIZE):
        end = min(start + _COLUMN_BATCH_SIZE, len(right))
        for character in right[start:end]:
            equal = char_masks[character] | vert_neg
            diag_zero = ((equal & vert_pos) + vert_pos) ^ vert_pos | equal
            horiz_pos = (vert_neg | (diag_zero | vert_pos) ^ column_mask) << 1 | 1
            horiz_neg = (vert_pos & diag_zero) << 1
            vert_pos = (horiz_neg | (diag_zero | horiz_pos) ^ column_mask) & column_mask
            vert_neg = horiz_pos & diag_zero & column_mask
        prefix_mask = column_mask >> len(right) - end
        yield end + (vert_pos & prefix_mask).bit_count() - (
            vert_neg & prefix_mask
        ).bit_count()


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_length = len(commonprefix([left, right]))
    suffix_length = len(
        commonprefix([left[prefix_length:][::-1], right[prefix_length:][::-1]])
    )
    return (
        left[prefix_length : len(left) - suffix_length],
        right[prefix_length : len(right) - suffix_length],
    )


def _distance_upper_bound(left: str, right: str, max_edits: int) -> int:
    """Return an upper bound on the edit distance, bisecting at shared anchors only while it exceeds ``max_edits``.

    This resolves near-duplicates of any length in roughly linear time.
    """
    if left == right:
        return 0
    max_length = max(len(left), len(right))
    middle = len(left) // 2
    if max_length <= max_edits or min(len(left), len(right)) < 2 * _ANCHOR_CHARS:
        return max_length
    anchor_pos = right.find(
        left[middle : middle + _ANCHOR_CHARS],
        max(0, middle - abs(len(left) - len(right)) - 32),
    )
    anchor_pos = anchor_pos if anchor_pos >= 0 else len(right) // 2
    prefix_bound = _distance_upper_bound(
        left[:middle], right[:anchor_pos], max_edits // 2
    )
    return prefix_bound + _distance_upper_bound(
        left[middle:], right[anchor_pos:], max_edits - prefix_bound
    )
