"""Test distinct-word encoding against full-text encoding, and section token counts against a per-character reference."""

from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.llm.token_counts import (
    count_section_tokens,
    concat_fields_with_sections,
    line_sections,
)
from fleetlake.llm.tokenizing import ByteLevelEncoder, encoder_for, vocabulary_path
from tests.comparing import assert_same_rows, plan_of, collect_rows
from tests.llm.building import documents, make_edge_case_rows, token_ids, tokenizer

FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85  　.,'!<|>aZé漢😀7",
    "the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "—",
]


@pytest.fixture(scope="module")
def encoder():
    return encoder_for(Path(vocabulary_path()).read_text(encoding="utf-8"))


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    encodings = [tokenizer().encode(text, add_special_tokens=False) for text in texts]
    column = pa.array(["before ", *texts])[1:]
    ids, bounds = encoder.ids(column)
    assert isinstance(encoder, ByteLevelEncoder)
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        encoding.ids for encoding in encodings
    ]
    text_offsets = accumulate(map(len, texts), initial=0)
    spans = [
        (offset + start, offset + end)
        for encoding, offset in zip(encodings, text_offsets)
        for start, end in encoding.offsets
    ]
    assert list(zip(*encoder.spans(column))) == spans


def reference_section_counts(
    text: str, lengths: list[int], rule: str, vocabulary: str
) -> list[tuple]:
    bounds = [
        *(min(offset, len(text)) for offset in accumulate(lengths[:-1], initial=0)),
        len(text),
    ]
    char_sections = [
        section
        for section, (start, end) in enumerate(pairwise(bounds))
        for _ in range(start, end)
    ]
    tokens = [
        char_sections[start:end]
        for start, end in tokenizer(vocabulary)
        .encode(text, add_special_tokens=False)
        .offsets
    ]
    assigned_sections = [
        token[{"first": 0, "middle": (len(token) - 1) // 2, "last": -1}[rule]]
        for token in tokens
    ]
    crossing_tokens = [token for token in tokens if len(set(token)) > 1]
    return [
        (
            section,
            start,
            end,
            assigned_sections.count(section),
            sum(section in token for token in crossing_tokens),
        )
        for section, (start, end) in enumerate(pairwise(bounds))
    ]


@pytest.mark.overlapped
@pytest.mark.parametrize(
    ("rule", "vocabulary"),
    [
        ("first", "byte_bpe_50k.json"),
        ("middle", "byte_bpe_50k.json"),
        ("last", "word_bpe_49k.json"),
    ],
)
def test_tokens_crossing_section_boundaries_are_assigned_by_rule(
    spark, rule, vocabulary
):
    texts = ["International understanding matters", "a😀b 漢字 naïve", "tiny", ""]
    rows = [(n, texts[n % 4], [n % 7, 0, n % 5, 2, 9, 1]) for n in range(60)]
    sections = F.transform("lengths", lambda length: F.struct(F.lit("part"), length))
    docs = documents(spark, rows, "doc_id LONG, text STRING, lengths ARRAY<INT>")
    assert_same_rows(
        count_section_tokens(docs, sections, vocabulary_path(vocabulary), rule).drop(
            "name"
        ),
        [
            (n, *counts)
            for n, *parts in rows
            for counts in reference_section_counts(*parts, rule, vocabulary)
        ],
    )


def test_line_token_counts_sum_to_document_totals_for_edge_case_rows(spark):
    counts = count_section_tokens(
        documents(spark, make_edge_case_rows()), line_sections(), vocabulary_path()
    )
    expected = [
        (doc_id, *section)
        for doc_id, text in make_edge_case_rows()
        for lengths in [[len(line) + 1 for line in (text or "").split("\n")]]
        for section in reference_section_counts(
            text or "", lengths, "middle", "byte_bpe_50k.json"
        )
    ]
    assert sum(row[4] for row in expected) == sum(
        len(token_ids(text)) for _, text in make_edge_case_rows()
    )
    assert "Exchange" not in plan_of(counts)
    assert_same_rows(counts.drop("name"), expected)
    assert (
        collect_rows(
            count_section_tokens(
                documents(spark, []), line_sections(), vocabulary_path()
            )
        )
        == []
    )


def test_counts_tokens_per_field_in_concatenated_text(spark):
    docs = documents(
        spark,
        [(1, "Good news", None, "It works")],
        "doc_id LONG, title STRING, lead STRING, body STRING",
    )
    text, sections = concat_fields_with_sections(["title", "lead", "body"], " ")
    counts = count_section_tokens(
        docs.withColumn("text", text), sections, vocabulary_path()
    )
    assert collect_rows(counts.select("name", "n_tokens", "n_crossing")) == [
        ("title", 3, 0),
        ("lead", 0, 1),
        ("body", 2, 1),
    ]


def test_counts_all_tokens_when_sections_or_lengths_are_missing(spark):
    input_sections = [
        None,
        [],
        [None],
        [{"name": "a", "length": -3}, {"name": "b", "length": None}],
    ]
    schema = "doc_id LONG, text STRING, parts ARRAY<STRUCT<name: STRING, length: INT>>"
    docs = documents(
        spark,
        [(n, "two words", parts) for n, parts in enumerate(input_sections)],
        schema,
    )
    assert_same_rows(
        count_section_tokens(docs, F.col("parts"), vocabulary_path()).select(
            "doc_id", "name", "n_tokens"
        ),
        [(0, None, 2), (1, None, 2), (2, None, 2), (3, "a", 0), (3, "b", 2)],
    )
