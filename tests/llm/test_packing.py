"""Test dominance reduction against exhaustive search, best fit against a per-item reference, and sequence packing."""

from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from fleetlake.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces
from fleetlake.llm.tokenizing import vocabulary_path
from tests.comparing import assert_same_rows, collect_dicts, collect_rows
from tests.llm.building import (
    documents,
    make_edge_case_rows,
    generate_text,
    token_ids,
    unpack_token_ids,
)


@cache
def fewest_bins(items: tuple[int, ...], capacity: int, room: int = 0) -> int:
    def min_bins_starting_with(item: int, rest: tuple[int, ...]) -> int:
        return (item > room) + fewest_bins(
            rest, capacity, (room if item <= room else capacity) - item
        )

    return min(
        (
            min_bins_starting_with(item, items[:n] + items[n + 1 :])
            for n, item in enumerate(items)
        ),
        default=0,
    )


def count_packed_items(packing: Counter) -> Counter:
    return Counter(item for pattern in packing.elements() for item in pattern)


def assert_contiguous_packing(pieces: list[dict], capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return the sequence count."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(5, 22) | st.integers(1, 40), max_size=8))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed, remainder = reduce_by_dominance(Counter(items), 40)
    assert count_packed_items(fixed) + remainder == Counter(items) and all(
        sum(pattern) <= 40 for pattern in fixed
    )
    assert fixed.total() + fewest_bins(
        tuple(sorted(remainder.elements())), 40
    ) == fewest_bins(tuple(sorted(items)), 40)


def test_dominance_reduction_fixes_single_items_pairs_and_triples():
    fixed, remainder = reduce_by_dominance(
        {99: 2, 70: 3, 30: 3, 60: 1, 38: 1, 45: 1, 28: 1, 26: 1}, 100
    )
    assert (fixed, remainder) == (
        {(99,): 2, (70, 30): 3, (60, 38): 1, (45, 28, 26): 1},
        {},
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9)))
def test_best_fit_decreasing_matches_per_item_reference(histogram):
    loads = []
    for item in sorted(Counter(histogram).elements(), reverse=True):
        loads.append(0)
        loads[loads.index(max(load for load in loads if load + item <= 30))] += item
    packing = best_fit_decreasing(histogram, 30)
    assert count_packed_items(packing) == histogram and sorted(
        map(sum, packing.elements())
    ) == sorted(filter(None, loads))


def test_packs_billions_of_items_into_few_patterns():
    histogram = {length: 10**7 * (length * 37 % 101 + 1) for length in range(1, 257)}
    packing = pack_histogram(histogram, 256)
    assert (
        len(packing) < 3 * 256
        and packing.total()
        < 1.01 * sum(map(int.__mul__, *zip(*histogram.items()))) / 256
    )
    with pytest.raises(ValueError):
        pack_histogram({257: 1}, 256)


def test_edge_case_rows_are_split_only_above_capacity_and_packed_contiguously(spark):
    rows = [
        *make_edge_case_rows(),
        (1_000, " a" * 127),
        (1_001, " a" * 128),
        *((n, generate_text(n, n % 45)) for n in range(400)),
    ]
    pieces_df = tokenize_and_split(
        documents(spark, rows), vocabulary_path(), end_id=2, capacity=128
    )
    packed_df = pack_pieces(pieces_df, 128)
    pieces = collect_dicts(packed_df)

    expected = []
    for doc_id, text in rows:
        ids = [*token_ids(text), 2]
        for piece, end in enumerate(reversed(range(len(ids), 0, -128))):
            expected.append(
                (
                    doc_id,
                    piece,
                    max(end - 128, 0),
                    min(end, 128),
                    ids[max(end - 128, 0) : end],
                )
            )
    assert_same_rows(
        [
            (*list(piece.values())[:4], unpack_token_ids(piece["ids"]))
            for piece in pieces
        ],
        expected,
    )
    assert (
        assert_contiguous_packing(pieces, 128)
        <= 1.01 * sum(piece["length"] for piece in pieces) / 128 + 1
    )

    sequences = {
        row["sequence_id"]: row
        for row in collect_dicts(
            assemble_sequences(pack_pieces(pieces_df.repartition(2), 128))
        )
    }
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece["offset"])]
            == piece["doc_id"]
        )
        assert (
            sequence["ids"][4 * piece["offset"] :].startswith(piece["ids"])
            or piece["doc_id"] == 922
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(
            pack_pieces(
                tokenize_and_split(documents(spark, []), vocabulary_path(), 2, 128), 128
            )
        )
        == []
    )
