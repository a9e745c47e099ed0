"""Tests that the chunk index finds all similar pairs with few false positives, or falls back to an all-pairs scan."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from fleetlake.llm import chunk_index
from fleetlake.llm.chunk_index import ChunkIndex, select_rare_chunk_sizes
from fleetlake.llm.edit_distance import allowed_edits, are_similar
from fleetlake.llm.edit_search import find_spanning_edges
from tests.llm.building import find_connected_components, generate_text


@pytest.fixture
def always_indexed(monkeypatch):
    for name in ("_INDEX_COST", "_MATCH_COST", "_VERIFY_COST"):
        monkeypatch.setattr(chunk_index, name, 0)


def shortlist(
    indexed_texts: list[str], query_texts: list[str], least: float = 0.8
) -> np.ndarray | None:
    index = ChunkIndex(indexed_texts, np.arange(len(indexed_texts)), least)
    return index.shortlist(
        query_texts,
        len(indexed_texts) + np.arange(len(query_texts)),
        select_rare_chunk_sizes(query_texts, least),
    )


def test_unrelated_lines_produce_few_candidates():
    lines = [generate_text(seed, 40)[:200] for seed in range(2000)]
    pairs = shortlist(lines[:1000], lines[999:]).T.tolist()
    assert [999, 0] in pairs and len(pairs) < 500


@pytest.mark.parametrize("length", [6, 10, 33, 64, 200, 601, 1999])
@pytest.mark.parametrize("mark", ["#", ""])
def test_finds_candidates_when_each_allowed_edit_changes_a_different_chunk(
    always_indexed, monkeypatch, length, mark
):
    # Synthetic test data: a line and deliberately corrupted copies.
    monkeypatch.setattr(chunk_index, "_ROW", 1)
    line = generate_text(length, length)[:length]
    max_edits = int(allowed_edits(length, 0.8))
    midpoints = (np.cumsum(list(select_rare_chunk_sizes([line], 0.8))) - 2).tolist()
    edit_positions = [
        midpoints[:max_edits],
        midpoints[-max_edits:],
        random.Random(length).sample(midpoints, max_edits),
    ]
    indexed_texts = [
        "".join(mark if n in positions else char for n, char in enumerate(line))
        for positions in map(set, edit_positions)
    ]
    padding = "#" * (max_edits // 2)
    indexed_texts += (
        [(line + padding)[-length:], (padding + line)[:length]]
        if mark
        else [line[max_edits:], line[:-max_edits]]
    )
    assert shortlist(indexed_texts, [line])[0].tolist() == [*range(len(indexed_texts))]


@pytest.mark.parametrize("row", [1, 8])
@pytest.mark.parametrize("least", [0.75, 0.8, 0.95, 1.0])
def test_pairs_and_components_match_brute_force(
    always_indexed, monkeypatch, least, row
):
    # Synthetic test data: random strings and deliberately corrupted copies.
    monkeypatch.setattr(chunk_index, "_ROW", row)
    rng = random.Random(least)
    texts = [
        "".join(rng.choices("abcdefghijklé漢 ", k=rng.randint(20, 60)))
        for _ in range(60)
    ]
    for _ in range(140):
        chars = list(rng.choice(texts))
        for position in rng.sample(
            range(len(chars)), round(len(chars) * (1 - least) * rng.uniform(0.8, 1.2))
        ):
            chars[position] = rng.choice(["", "x", chars[position] + "y"])
        texts.append("".join(chars))
    texts.sort(key=len)
    expected_edges = {
        (a, b)
        for b, text in enumerate(texts)
        for a in range(b)
        if are_similar(texts[a], text, least)
    }
    pairs = shortlist(texts, texts, least)
    assert expected_edges and expected_edges <= set(zip(*pairs.tolist()))
    actual_edges = find_spanning_edges(
        texts, np.arange(len(texts)), len(texts), 0, least, pairs
    )
    assert find_connected_components(
        range(len(texts)), actual_edges
    ) == find_connected_components(range(len(texts)), expected_edges)


def test_finds_repeated_character_line_despite_many_chunk_matches(always_indexed):
    assert shortlist(["a" * 1990], ["a" * 2000]).tolist() == [[0], [0]]


@pytest.mark.parametrize("times", [1, 3, 8, 9, 300])
@pytest.mark.parametrize("most", [256, 512, 32_000, 1 << 15, 1 << 16])
def test_match_counters_do_not_overflow(times, most):
    counters = chunk_index._HostCounters(5)
    for counts in (
        [times, times - 1, most + times - 1, 0, most],
        [0, times, 0, times + 1, times - 1],
    ):
        text_ids = np.repeat(np.arange(5, dtype=np.uint16), counts)
        assert counters.frequent(text_ids, times) == [
            text_id for text_id, count in enumerate(counts) if count >= times
        ]


def test_repetitive_lines_sharing_only_a_word_and_alphabet_are_not_candidates(
    always_indexed,
):
    # Synthetic test data: each line deliberately repeats one shared word and one unique word.
    lines = [
        "cheap " * 20 + "".join(random.Random(seed).sample(ascii_lowercase, 26)) * 30
        for seed in range(20)
    ]
    assert shortlist(lines, lines).tolist() == [[*range(20)]] * 2


@pytest.mark.parametrize("batch", [1, 50])
def test_candidate_pairs_are_independent_of_batch_size(
    always_indexed, monkeypatch, batch
):
    lines = sorted(
        (generate_text(seed % 40, 60)[: 150 + seed] for seed in range(120)), key=len
    )
    expected = shortlist(lines[:90], lines).tolist()
    for name in ("_BATCH_CHUNKS", "_BATCH_MATCHES", "_BATCH_PAIRS"):
        monkeypatch.setattr(chunk_index, name, batch)
    assert (
        len(expected[0]) > len(lines)
        and shortlist(lines[:90], lines).tolist() == expected
    )


@pytest.mark.parametrize("least", [0.72, 0.8, 0.9, 1.0])
def test_chunks_exactly_cover_lines_of_any_length(least):
    line = generate_text(0, 600)
    lengths = np.array([*range(12, 200), *range(200, 2001, 100)])
    sizes = list(select_rare_chunk_sizes([line[:length] for length in lengths], least))
    assert set(sizes) <= {3, 4, 5, 6} and sum(sizes) == lengths.sum()
    assert set(lengths.cumsum()) <= set(np.cumsum(sizes))


def test_falls_back_to_full_scan_for_unsuitable_inputs():
    lines = [generate_text(seed, 40)[:200] for seed in range(1000)]
    templated_lines = [lines[0][:100] + line[100:] for line in lines]
    assert shortlist(templated_lines, templated_lines) is None
    assert shortlist(lines, lines, least=0.6) is None
    assert shortlist(lines, ["a", *lines]) is None
    assert shortlist(lines, lines[:3]) is None
