"""Tests for content-defined chunking against a byte-by-byte gear hash, and for passage deduplication."""

from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetlake.llm.chunk_dedup import GEAR, ChunkingConfig, remove_repeated_passages
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import documents, make_edge_case_rows, generate_text


def reference_chunk_bounds(text: bytes, config: ChunkingConfig) -> list[int]:
    bounds, rolling_hash, last_candidate = [0], 0, 0
    for end, byte in enumerate(text, 1):
        rolling_hash = ((rolling_hash << 1) + int(GEAR[byte])) & 0xFFFF
        is_candidate = rolling_hash >> (16 - config.mask_bits) == 0
        if (
            is_candidate
            and end - last_candidate >= config.min_bytes
            or end in (bounds[-1] + config.max_bytes, len(text))
        ):
            bounds.append(end)
        last_candidate = end if is_candidate else last_candidate
    return bounds


@settings(deadline=None)
@given(
    st.binary(max_size=400)
    | st.integers(0, 300).map(lambda n_words: generate_text(n_words, n_words).encode())
)
def test_chunk_bounds_match_reference_rolling_hash(text):
    assert ChunkingConfig().bounds(text).tolist() == reference_chunk_bounds(
        text, ChunkingConfig()
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(1, 2_000).encode()
    edited_text = b"x" + text[:7_000] + b"inserted" + text[7_000:]
    before, after = (
        set(ChunkingConfig(telling_bytes=1).chunks(version)[2])
        for version in (text, edited_text)
    )
    assert len(before) > 300 and len(before - after) <= 5
    starts, _, digests = ChunkingConfig().chunks(text)
    changed_starts = starts[~np.isin(digests, ChunkingConfig().chunks(edited_text)[2])]
    assert all(start == 0 or abs(start - 7_000) < 200 for start in changed_starts)


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    passages = [
        generate_text(f"shared {n}", 51, language)
        for n in range(20)
        for language in ("north", "east")
    ]
    unspaced = generate_text("unspaced", 80, "east").replace(" ", "")
    texts = [
        f"{generate_text(n, 20 + n % 7)} {passage} {generate_text(-1 - n, 20)}"
        for n, passage in enumerate(3 * passages)
    ]
    texts += [
        generate_text("clean", 500),
        unspaced,
        f"文字{unspaced}文字",
        " and again ".join(2 * [generate_text("own", 60)]),
        texts[0],
    ]
    deduped_df = remove_repeated_passages(documents(spark, [*enumerate(texts)]))
    result = {doc_id: rest for doc_id, *rest in collect_rows(deduped_df)}

    for doc_id, (deduped_text, spans) in result.items():
        offsets = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(texts[doc_id]),
        ]
        assert deduped_text == "".join(
            texts[doc_id][start:end] for start, end in list(pairwise(offsets))[::2]
        )
    assert {doc_id for doc_id, (_, spans) in result.items() if not spans} == {
        *range(40),
        120,
        121,
    }
    for doc_id in range(40, 120):
        (span,) = result[doc_id][1]
        removed = texts[doc_id][span["start"] : span["end"]]
        assert removed == f"{passages[doc_id % 40]} "
    assert [result[doc_id][0] for doc_id in (122, 123, 124)] == [
        "文字文字",
        f"{generate_text('own', 60)} and again ",
        "",
    ]


def test_preserves_new_text_made_of_previously_seen_phrases(spark):
    text = generate_text("new", 300).encode()
    # Each earlier document contains one chunk, with just enough preceding context to get the same chunk boundary.
    phrases = [
        text[max(start - 28, 0) : end].decode()
        for start, end in pairwise(ChunkingConfig().bounds(text))
    ]
    rows = [
        (n, f"{generate_text(n, 9)} {phrase}#{generate_text(-1 - n, 9)}")
        for n, phrase in enumerate(phrases)
        if len(phrase) < 84
    ]
    result = collect_rows(
        remove_repeated_passages(documents(spark, [*rows, (1_000, text.decode())]))
    )
    assert len(rows) > 0.8 * len(phrases) and not any(spans for _, _, spans in result)


def test_respects_character_boundaries_and_keeps_first_of_consecutive_repeats(spark):
    passage = generate_text("edges", 60, "east").replace(" ", "")
    repeated_line = f"{generate_text('turn', 9)}\n"
    # Each pair of characters shares its first or last UTF-8 byte.
    rows = [(1, f"é{passage}я"), (2, f"ĩ{passage}ю"), (3, repeated_line * 50)]
    result = remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(result, [rows[0], (2, "ĩю"), (3, repeated_line)])


def test_passage_shared_by_all_documents_is_kept_only_in_first(spark):
    rows = [
        (n, f"{generate_text(n, 5)} {generate_text('everywhere', 60)}")
        for n in range(300, 0, -1)
    ]
    result = collect_rows(
        remove_repeated_passages(
            documents(spark, [(None, generate_text("everywhere", 60)), *rows])
        )
    )
    assert [doc_id for doc_id, _, spans in result if not spans] == [1]


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    expected = [(doc_id, text or "", []) for doc_id, text in make_edge_case_rows()]
    assert_same_rows(
        remove_repeated_passages(documents(spark, make_edge_case_rows())), expected
    )
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []
