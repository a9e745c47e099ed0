"""Tests for Wu-Manber phrase search and decontamination against a brute-force search."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.decontamination import (
    TABLE_BYTES,
    drop_contaminated,
    find_contamination,
)
from fleetlake.llm.wu_manber import PhraseSearch
from tests.building import create_df
from tests.comparing import assert_same_rows, plan_of, collect_rows
from tests.llm.building import documents, make_edge_case_rows, generate_text

WORDS = st.lists(
    st.sampled_from([b"a", b"a", b"a", b"b", b"ab"]), min_size=1, max_size=12
)

# Synthetic benchmark items: long, short and empty texts, one text with two IDs, a duplicate row and a null ID.
BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", n_words))
    for n, n_words in enumerate([30, 11, 10, 9, 4, 2, 1, 0])
]
BENCHMARK_ITEMS += [
    (10, BENCHMARK_ITEMS[2][1]),
    BENCHMARK_ITEMS[0],
    (None, generate_text("nameless", 12)),
    (11, None),
    (12, "École naïve"),
]


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_match(text: str | None) -> tuple[int, list[int], list[str]]:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            matched_positions.update(range(start, start + size))
            item_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, item_ids - {None}))


@settings(deadline=None, max_examples=200)
@given(st.lists(WORDS, max_size=8, unique_by=tuple), st.lists(WORDS, max_size=4))
def test_phrase_search_finds_all_occurrences(phrases, fillers):
    words = [word for part in fillers + phrases[::2] + fillers for word in part]
    matches = PhraseSearch(pa.array(map(b" ".join, phrases), pa.binary())).occurrences(
        words
    )
    assert sorted(matches) == [
        (phrase_index, start, start + len(phrase))
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def test_phrase_search_skips_most_of_uncontaminated_text():
    class AccessCountingList(list):
        looks = 0

        def __getitem__(self, index):
            self.looks += 1
            return super().__getitem__(index)

    words = AccessCountingList(generate_text("clean", 8_000).encode().split())
    assert not list(
        PhraseSearch(
            pa.array([generate_text(n, 10).encode() for n in range(300)])
        ).occurrences(words)
    )
    assert words.looks < len(words) / 7


@pytest.mark.overlapped
@pytest.mark.parametrize("table_bytes", [TABLE_BYTES, 1_500])
def test_contamination_matches_brute_force_with_one_or_multiple_tables(
    spark, table_bytes
):
    texts = [
        f"{generate_text(n, 9)} {item_text} {generate_text(-n, 3)}"
        for n, (_, item_text) in enumerate(BENCHMARK_ITEMS)
    ]
    texts += [
        BENCHMARK_ITEMS[0][1].upper().replace(" ", " -\n"),
        " ".join(BENCHMARK_ITEMS[0][1].split()[5:14]),
        "école naïve",
    ]
    texts.append(" ".join(texts))
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), *make_edge_case_rows()]
    docs = documents(spark, rows)
    benchmark_df = create_df(spark, BENCHMARK_ITEMS, "item_id LONG, text STRING")

    contamination_df = find_contamination(docs, benchmark_df, table_bytes=table_bytes)
    assert ("Exchange" in plan_of(contamination_df)) == (table_bytes < TABLE_BYTES)
    assert_same_rows(
        contamination_df, [(doc_id, *reference_match(text)) for doc_id, text in rows]
    )
    clean_df = documents(spark, [row for row in rows if not reference_match(row[1])[1]])
    assert_same_rows(
        drop_contaminated(docs, benchmark_df, table_bytes=table_bytes), clean_df
    )


def test_handles_empty_benchmark_or_corpus(spark):
    empty_benchmark_df, benchmark_df = (
        create_df(spark, items, "item_id LONG, text STRING")
        for items in ([], BENCHMARK_ITEMS)
    )
    assert collect_rows(
        find_contamination(documents(spark, [(1, "two words")]), empty_benchmark_df)
    ) == [(1, 2, [], [])]
    assert collect_rows(find_contamination(documents(spark, []), benchmark_df)) == []
