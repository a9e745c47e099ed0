"""Test fuzzy line deduplication against a reference Levenshtein distance and brute-force pairwise comparison."""

import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.corpus import read_table
from fleetlake.llm.edit_distance import are_similar, edit_distance
from fleetlake.llm.line_dedup import SimilarityConfig, remove_repeated_lines
from fleetlake.llm.line_fingerprints import compute_fingerprints, normalize_lines
from fleetlake.session import temporary_settings
from fleetlake.tuning import BLOCK_ROWS
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    documents,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def normal_form(line: str) -> str:
    return re.sub(r"[\x00-/:-`{-\x7f]+", " ", line.lower()).strip(" ")


def mutate_words(line: str, rng: random.Random, num_changes: int = 1) -> str:
    words = line.split()
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = generate_text(rng.random(), 1)
    return " ".join(words)


def is_candidate_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left == right).any(axis=1) & SimilarityConfig().are_close(left, right)


def reference_retained_ids(lines: list[str], threshold: float) -> set[int]:
    def is_match(left: str, right: str) -> bool:
        max_edits = round((1 - threshold) * max(len(left), len(right)), 6)
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    normalized = list(map(normal_form, lines))
    edges = [
        (i, j)
        for i, j in combinations(range(len(lines)), 2)
        if is_match(normalized[i], normalized[j])
    ]
    return set(map(min, find_connected_components(range(len(lines)), edges).values()))


def collect_retained_ids(spark, lines: list[str], threshold: float) -> set[int]:
    result = remove_repeated_lines(
        documents(spark, [*enumerate(lines)]), SimilarityConfig(threshold)
    )
    return {
        doc_id for doc_id, text in collect_rows(result.select("doc_id", "text")) if text
    }


@settings(deadline=None, max_examples=200)
@given(
    st.text("abé", max_size=70),
    st.text("abé", max_size=70),
    st.sampled_from([0.3, 0.6, 0.8, 1.0]),
)
def test_edit_distance_and_similarity_are_exact(left, right, threshold):
    distance = levenshtein(left, right)
    assert edit_distance(left, right) == distance
    assert are_similar(left, right, threshold) == (
        distance <= round((1 - threshold) * max(len(left), len(right)), 6)
    )


def test_similarity_is_exact_at_threshold_for_long_lines():
    rng = random.Random(1)
    for seed in range(30):
        left = generate_text(seed, 60)
        right = mutate_words(left, rng, seed + 1)
        distance = edit_distance(left, right)
        max_length = max(len(left), len(right))
        assert are_similar(left, right, 1 - distance / max_length)
        assert not are_similar(left, right, 1 - (distance - 1) / max_length)


@settings(deadline=None)
@given(st.lists(st.text(" \t.,-aZ7É漢", max_size=12), max_size=5))
def test_normalization_ignores_case_whitespace_and_punctuation(lines):
    assert normalize_lines(pa.array(lines, pa.string())).to_pylist() == list(
        map(normal_form, lines)
    )


@pytest.mark.parametrize(
    ("words", "recall"), [(8, 0.85), (12, 0.95), (20, 0.95), (40, 0.85), (200, 0.95)]
)
def test_candidate_recall_is_high_for_word_changes_and_perfect_for_number_changes(
    words, recall
):
    def fingerprint(lines):
        return compute_fingerprints(
            normalize_lines(pa.array(lines)), SimilarityConfig().blocks, 0.2
        )

    rng = random.Random(words)
    lines = [f"{generate_text(seed, words)} 2019" for seed in range(200)]
    assert (
        is_candidate_pair(
            fingerprint(lines), fingerprint([mutate_words(line, rng) for line in lines])
        ).mean()
        > recall
    )
    assert is_candidate_pair(
        fingerprint(lines),
        fingerprint([line.replace("2019", "2024") for line in lines]),
    ).all()
    assert not is_candidate_pair(fingerprint(lines[1:]), fingerprint(lines[:-1])).any()
    assert (fingerprint(lines[::-1])[::-1] == fingerprint(lines)).all()


@pytest.mark.parametrize("words", [12, 16, 24])
def test_short_line_with_any_single_typo_shares_bucket_with_original(words):
    line = normal_form(generate_text(words, words))
    mistyped = [
        f"{line[:i]}x{line[i + 1 :]}" for i, char in enumerate(line) if char != " "
    ]
    blocks = compute_fingerprints(
        pa.array([line, *mistyped]), SimilarityConfig().blocks, 0.2
    )
    assert is_candidate_pair(blocks[1:], blocks[:1]).all()


@pytest.mark.overlapped
@pytest.mark.parametrize(("block_rows", "least"), [("2000", 0.8), ("3", 0.96)])
def test_keeps_first_line_per_group_even_in_oversized_buckets(spark, block_rows, least):
    rng = random.Random(2)
    lines = [generate_text(seed, 40) for seed in range(12)]
    for _ in range(150):
        lines.append(
            mutate_words(
                rng.choice([lines[0], rng.choice(lines)]), rng, rng.choice([0, 1, 1, 2])
            )
        )
    rng.shuffle(lines)
    retained_ids = reference_retained_ids(lines, least)
    assert len(retained_ids) < len(set(lines)) - 20

    doc_starts = range(0, len(lines), 3)
    docs = documents(
        spark, [(start, "\n".join(lines[start : start + 3])) for start in doc_starts]
    )
    with temporary_settings(
        spark,
        {
            BLOCK_ROWS.key: block_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        },
    ):
        result = remove_repeated_lines(docs, SimilarityConfig(least), "gone")
    expected = [
        (
            start,
            "\n".join(lines[start + n] for n in range(3) if n not in removed),
            removed,
        )
        for start in doc_starts
        for removed in [[n for n in range(3) if start + n not in retained_ids]]
    ]
    assert_same_rows(result.select("doc_id", "text", "gone"), expected)


@pytest.mark.overlapped
@pytest.mark.parametrize(
    ("block_rows", "least"), [("2000", 0.8), ("1", 0.8), ("2", 0.6)]
)
def test_finds_duplicates_within_threshold_regardless_of_edit_position(
    spark, block_rows, least
):
    # Synthetic data: lines deliberately corrupted with the maximum allowed number of edits, and with one more.
    lines = []
    for length, extra_edits, variant_index in product(
        [5, 14, 64, 130, 400], [0, 1], range(4)
    ):
        line = (
            normal_form(
                generate_text(len(lines), length, ["north", "east"][variant_index % 2])
            )[: length - 1]
            + "z"
        )
        edits = int(round((1 - least) * length, 6)) + extra_edits
        positions = {i * length // edits for i in range(edits)}
        variants = [
            "".join(
                replacement if n in positions else char for n, char in enumerate(line)
            )
            for replacement in ("漢", "")
        ]
        variants += [line[edits:], line[edits // 2 :] + "q" * (edits // 2)]
        lines += [line, variants[variant_index]]
    with temporary_settings(spark, {BLOCK_ROWS.key: block_rows}):
        assert collect_retained_ids(spark, lines, least) == reference_retained_ids(
            lines, least
        )


def test_each_line_is_shuffled_once_regardless_of_band_count(spark, monkeypatch):
    def make_spy(shuffle):
        def spy(df, *args):
            if "text" in df.columns:
                shuffled_counts.append(df.count())
            return shuffle(df, *args)

        return spy

    # Synthetic data: equal-length lines, plus copies deliberately corrupted so that their fingerprints differ.
    lines, shuffled_counts = [
        normal_form(generate_text(seed, 30))[:99] + "z" for seed in range(60)
    ], []
    lines += [re.sub("(....).", r"\1q", line) for line in lines[:30]]
    df_class = type(spark.range(0))
    for name in ("repartition", "repartitionById"):
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))
    with temporary_settings(spark, {BLOCK_ROWS.key: "1"}):
        assert collect_retained_ids(spark, lines, 0.8) == set(range(60))
    assert sum(shuffled_counts) == len(lines)


def test_finds_variants_in_bands_large_enough_to_be_indexed(spark):
    # Synthetic data: lines of similar length, plus copies deliberately corrupted with the maximum allowed edits.
    lines = [
        normal_form(generate_text(seed, 30))[: 99 + seed % 3 * 5] + "z"
        for seed in range(4500)
    ]
    variants = [re.sub("(..)[^ ](..)|(.....)", r"\1\2\3", line) for line in lines[:40]]
    variants += [re.sub("(....).", r"\1q", line) for line in lines[40:80]]
    similar = [
        are_similar(line, normal_form(variant), 0.8)
        for line, variant in zip(lines, variants)
    ]
    assert sum(similar[:40]) > 20 and all(similar[40:])
    with temporary_settings(spark, {BLOCK_ROWS.key: "120"}):
        retained_ids = collect_retained_ids(spark, lines + variants, 0.8)
    assert retained_ids == {
        doc_id
        for doc_id, is_duplicate in enumerate([False] * len(lines) + similar)
        if not is_duplicate
    }


def test_creates_no_tasks_for_band_pairs_with_incompatible_lengths(spark, monkeypatch):
    def spy(df, *args):
        if "shorter" in df.columns:
            task_and_pair_counts.append((df.rdd.getNumPartitions(), df.count()))
        return map_in_arrow(df, *args)

    df_class = type(spark.range(0))
    task_and_pair_counts = []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(df_class, "mapInArrow", spy)
    lines = [generate_text(step, int(600 * 1.3**step)) for step in range(9)]
    with temporary_settings(spark, {BLOCK_ROWS.key: "1"}):
        assert collect_retained_ids(spark, lines, 0.8) == set(range(len(lines)))
    assert task_and_pair_counts == [(len(lines), len(lines))]


def test_single_band_is_searched_in_one_pass(spark, monkeypatch):
    def spy(df, *args):
        if "shorter" in df.columns:
            pair_counts.append(df.count())
        return map_in_arrow(df, *args)

    df_class, pair_counts = type(spark.range(0)), []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(df_class, "mapInArrow", spy)
    lines = [normal_form(generate_text(seed, 50))[:149] + "z" for seed in range(26)]
    with temporary_settings(spark, {BLOCK_ROWS.key: "1"}):
        assert collect_retained_ids(spark, lines, 0.8) == set(range(len(lines)))
    assert pair_counts == [1]


def test_deduplication_of_short_sample_lines_matches_brute_force(spark, sample_dir):
    texts = collect_rows(
        read_table(spark, sample_dir, "documents").select("text").dropna()
    )
    normalized = {normal_form(line) for (text,) in texts for line in text.split("\n")}
    lines = sorted(line for line in normalized if 0 < len(line) <= 50)
    retained_ids = reference_retained_ids(lines, 0.8)
    assert (
        len(retained_ids) < len(lines)
        and collect_retained_ids(spark, lines, 0.8) == retained_ids
    )


def test_removes_boilerplate_and_preserves_edge_case_rows_and_other_columns(spark):
    notice = "Copyright 2019 by the makers of this page. All rights reserved."
    before = [
        (None, notice),
        (2, f"{notice.upper()}\n\nSecond story\n---\n{notice.replace('2019', '2024')}"),
        (1, f"First story\n\n---\n{notice}\nfirst  story!"),
    ]
    after = [
        (None, ""),
        (2, "\nSecond story\n---"),
        (1, f"First story\n\n---\n{notice}"),
    ]
    result = remove_repeated_lines(
        documents(
            spark, [before[2], *before, *make_edge_case_rows(), before[1], before[2]]
        )
    )
    assert_same_rows(
        result,
        documents(
            spark, [after[2], *after, *make_edge_case_rows(), after[1], after[2]]
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(documents(spark, []))) == []
