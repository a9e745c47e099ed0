"""Bin packing on a histogram of lengths.

Items of equal length are interchangeable, so a packing is represented as a small set of patterns with a
bin count for each. Time and memory scale with the capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping

# Lengths of the items packed into one bin.
Pattern = tuple[int, ...]


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Fix provably optimal bins by dominance reduction, then pack the remainder with best-fit decreasing."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Lengths must lie between 1 and {capacity}")
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Return bins that belong to some optimal packing, and the remaining items (Martello and Toth, 1990).

    Set A dominates set B if B can be partitioned into subsets that are each no larger than a distinct
    item of A. A feasible set that dominates all others containing a given item can be fixed as a bin.
    Removing items only eliminates alternatives, so the pattern is repeated until its items run out.
    """
    remaining = +Counter(histogram)
    fixed_bins = Counter()
    lengths = sorted(remaining)
    changed = True
    while changed:
        changed = False
        for length in reversed(lengths.copy()):
            while remaining[length]:
                free_space = capacity - length
                # The dominance checks need at most three items of each length.
                candidates = [
                    candidate
                    for candidate in lengths[: bisect_right(lengths, free_space)]
                    for _ in range(min(3, remaining[candidate] - (candidate == length)))
                ]
                dominant_items = _find_dominant_items(candidates, free_space)
                if dominant_items is None:
                    break
                item_counts = Counter((length, *dominant_items))
                bin_count = min(
                    remaining[item] // per_bin for item, per_bin in item_counts.items()
                )
                fixed_bins[
                    tuple(sorted(item_counts.elements(), reverse=True))
                ] += bin_count
                remaining.subtract(
                    {item: per_bin * bin_count for item, per_bin in item_counts.items()}
                )
                lengths = [item for item in lengths if remaining[item]]
                changed = True
    return fixed_bins, +remaining


def _find_dominant_items(candidates: list[int], free_space: int) -> Pattern | None:
    """Return up to two of the ascending ``candidates`` that dominate all other ways to fill ``free_space``, or None."""
    if len(candidates) < 2 or candidates[-1] == free_space:
        return tuple(candidates[-1:])
    if len(candidates) > 2 and sum(candidates[:3]) <= free_space:
        return None
    largest = candidates[-1]
    if largest >= _max_pair_sum(candidates, free_space):
        return (largest,)
    fit_count = bisect_right(candidates, free_space - largest, hi=len(candidates) - 1)
    too_large = candidates[fit_count : fit_count + 2]
    if fit_count and (len(too_large) < 2 or sum(too_large) > free_space):
        return largest, candidates[fit_count - 1]
    return None


def _max_pair_sum(sorted_lengths: list[int], limit: int) -> int:
    """Return the largest sum of two items that does not exceed ``limit``, or zero if no pair fits."""
    max_sum, low, high = 0, 0, len(sorted_lengths) - 1
    while low < high:
        if (total := sorted_lengths[low] + sorted_lengths[high]) > limit:
            high -= 1
        else:
            max_sum, low = max(max_sum, total), low + 1
    return max_sum


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are updated in bulk."""
    # Sorted (free_space, pattern, bin_count) tuples, initialized with enough empty bins for any packing.
    bin_groups: list[tuple[int, Pattern, int]] = [
        (capacity, (), sum(histogram.values()))
    ]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, bin_count = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            # The selected bin remains the best fit until no more items of this length fit in it.
            per_bin = min(free_space // length, remaining)
            bins_used = min(bin_count, remaining // per_bin)
            insort(
                bin_groups,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    bins_used,
                ),
            )
            if bin_count > bins_used:
                insort(bin_groups, (free_space, pattern, bin_count - bins_used))
            remaining -= per_bin * bins_used
    packing = Counter()
    for _, pattern, bin_count in bin_groups:
        packing[pattern] += bin_count
    del packing[()]
    return packing
