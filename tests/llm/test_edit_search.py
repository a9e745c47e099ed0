"""Tests that edit-distance search finds all similar pairs and prunes nearly all others with its cheapest bounds."""

import random
import tracemalloc

import numpy as np
import pytest

from fleetlake.llm import edit_search
from fleetlake.llm.edit_distance import allowed_edits, are_similar
from tests.llm.building import find_connected_components, generate_text


def find_similar_groups(
    texts: list[str], min_similarity: float
) -> dict[int, frozenset[int]]:
    return find_connected_components(
        range(len(texts)),
        edit_search.find_spanning_edges(
            texts, np.arange(len(texts)), len(texts), 0, min_similarity
        ),
    )


@pytest.mark.parametrize("length", [1000, 2000, 3000])
def test_chunk_filter_alone_prunes_unrelated_long_lines(monkeypatch, length):
    def counting_filter(masks, candidates, *args):
        candidate_counts.append(len(candidates))
        return original_filter(masks, candidates, *args)

    original_filter = edit_search._with_fitting_pieces
    candidate_counts = []
    monkeypatch.setattr(edit_search, "_with_fitting_pieces", counting_filter)
    texts = [generate_text(seed, length // 4)[:length] for seed in range(60)]
    assert len(set(find_similar_groups(texts, 0.8).values())) == len(texts)
    assert sum(candidate_counts) < len(texts)


@pytest.mark.parametrize("length", [5, 33, 200, 601, 1000, 1500, 2503])
@pytest.mark.parametrize("kind", ["replaced", "dropped", "added", "cut", "moved"])
def test_finds_pairs_at_max_edit_distance_for_any_length(length, kind):
    # Synthetic test data: a line and a deliberately corrupted copy.
    line = generate_text(length, length)[:length]
    max_edits = int(allowed_edits(length, 0.8))
    edit_positions = {i * length // max_edits + 2 for i in range(max_edits)}
    replaced, dropped = (
        "".join(
            replacement if n in edit_positions else char for n, char in enumerate(line)
        )
        for replacement in ("#", "")
    )
    pairs = {
        "replaced": [line, replaced],
        "dropped": [dropped, line],
        "added": [dropped, replaced],
        "cut": [line[max_edits:], line],
        "moved": [line, line[max_edits // 2 :] + "#" * (max_edits // 2)],
    }
    assert find_similar_groups(pairs[kind], 0.8)[0] == {0, 1}


@pytest.mark.parametrize("least", [0.6, 0.8, 0.9])
def test_components_match_brute_force_regardless_of_batching(monkeypatch, least):
    # Synthetic test data: random strings and deliberately corrupted copies.
    rng = random.Random(least)
    texts = [
        "".join(rng.choices("abcdeé漢 ", k=rng.randint(1, 40))) for _ in range(150)
    ]
    for _ in range(200):
        chars = list(rng.choice(texts))
        for position in rng.sample(
            range(len(chars)), round(len(chars) * (1 - least) * rng.uniform(0.8, 1.2))
        ):
            chars[position] = rng.choice(["", "x", chars[position] + "y"])
        texts.append("".join(chars))
    texts = sorted(filter(None, texts), key=len)
    expected_edges = [
        (a, b)
        for b, text in enumerate(texts)
        for a in range(b)
        if are_similar(texts[a], text, least)
    ]
    for name, value in {
        "_HOSTS": 130,
        "_HOST_SPREAD": 3,
        "_GUESTS": 90,
        "_CACHED_WORDS": 50,
        "_LANES": 200,
    }.items():
        monkeypatch.setattr(edit_search, name, value)
    for chunking in edit_search._CHUNKINGS.values():
        monkeypatch.setattr(edit_search, "_CHUNKINGS", {0: chunking})
        assert find_similar_groups(texts, least) == find_connected_components(
            range(len(texts)), expected_edges
        )


def test_non_candidate_texts_are_not_copied():
    texts = [generate_text(0, 400)[:2000]] * 2000
    tracemalloc.start()
    try:
        edges = list(
            edit_search.find_spanning_edges(
                texts, np.arange(2000), 1000, 1000, 0.8, np.array([[3], [5]])
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert edges == [(1005, 3)] and peak_bytes < sum(map(len, texts)) / 2


def test_finds_chunks_across_hash_batch_boundaries(monkeypatch):
    monkeypatch.setattr(edit_search, "_HASHED_AT_ONCE", 7)
    line = generate_text(0, 100)[:400]
    assert find_similar_groups(
        [line[:9], line[80:], generate_text(1, 100)[:350], line], 0.8
    )[1] == {1, 3}


@pytest.mark.parametrize(("length", "width"), [(3, 70), (64, 64), (300, 129)])
def test_code_columns_cover_every_offset_and_clip_at_boundaries(length, width):
    codes = np.arange(length).astype(np.uint8)
    starts = np.arange(-width, length + width)[None]
    expected = [
        codes.take(starts + offset, mode="clip") % edit_search._CODES
        for offset in range(width)
    ]
    assert np.array_equal(
        list(edit_search._iter_code_columns(codes, starts, width)), expected
    )
