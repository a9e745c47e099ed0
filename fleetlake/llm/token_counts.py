"""Token counts per section or field of a document.

Tokens can cross section boundaries, so tokenizing sections separately would give incorrect counts.
Instead, each document is encoded once and its tokens are joined to its sections by character span.
"""

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.corpus import id_column, text_column
from fleetlake.llm.tasks import sizes_to_offsets, slice_batches, segment_positions
from fleetlake.llm.tokenizing import broadcast_encoder

# A token belongs to the section of its anchor character, at value / 2 of the way from its first to its last.
_TOKEN_ANCHORS = {"first": 0, "middle": 1, "last": 2}

_SECTIONS_DDL = "ARRAY<STRUCT<name: STRING, length: LONG>>"
_SLICE_BYTES = 2 << 20


def line_sections() -> Column:
    """Return one section per line of ``text``, including its line break, named ``text`` or ``blank``."""

    def to_section(line: Column) -> Column:
        return F.struct(
            F.when(line.rlike(r"\S"), "text").otherwise("blank"), F.length(line) + 1
        )

    return F.transform(F.split(text_column(), "\n"), to_section)


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text of ``fields`` and one section per field, including its trailing separator."""
    sections = (
        F.struct(F.lit(field), F.length(text_column(field)) + len(separator))
        for field in fields
    )
    return F.concat_ws(separator, *map(text_column, fields)), F.array(*sections)


def count_section_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: str,
    rule: Literal["first", "middle", "last"] = "middle",
) -> DataFrame:
    """Count the tokens in each section of ``text``, assigning every token to exactly one section.

    ``sections`` is an array of (name, length in code points) structs. Sections are contiguous from the
    start of the text and clipped to its end, and the last one extends over any remaining text.
    A token that crosses a boundary is assigned by its first, middle or last character, according to
    ``rule``. ``middle`` picks the side containing more of the token, or the earlier side on a tie.

    Returns one row per section with ``doc_id``, the ``section`` index, ``name``, ``start``, ``end``,
    ``n_tokens`` and ``n_crossing`` (tokens only partly inside the section, wherever they are assigned).

    A null or empty array is treated as one unnamed section, a null or negative length as zero, and
    null text as empty. Text is never truncated. Rows are processed independently, including
    duplicates and null ids. Other columns are ignored; empty input produces empty output.
    """
    anchor = _TOKEN_ANCHORS[rule]
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            section_lists = _fill_empty_sections(batch["sections"])
            names, lengths = section_lists.flatten().flatten()
            counts = section_lists.value_lengths().to_numpy()
            offsets = sizes_to_offsets(pc.utf8_length(batch["text"]))
            row_idx = np.repeat(np.arange(batch.num_rows), counts)
            start, end = _section_spans(
                np.maximum(lengths.fill_null(0), 0), counts, offsets
            )
            n_tokens, n_crossing = _join_spans(
                *get_encoder().spans(batch["text"]), start, end, anchor
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "section": segment_positions(counts).astype(np.int32),
                    "name": names,
                    "start": start - offsets[row_idx],
                    "end": end - offsets[row_idx],
                    "n_tokens": n_tokens,
                    "n_crossing": n_crossing,
                }
            )

    return docs.select(
        id_column(), text_column(), sections.cast(_SECTIONS_DDL).alias("sections")
    ).mapInArrow(
        count_tokens,
        "doc_id LONG, section INT, name STRING, start LONG, end LONG, n_tokens LONG, n_crossing LONG",
    )


def _fill_empty_sections(sections: pa.ListArray) -> pa.ListArray:
    has_sections = pc.greater(sections.value_lengths().fill_null(0), 0)
    return pc.if_else(
        has_sections, sections, pa.scalar([{"name": None, "length": 0}], sections.type)
    )


def _section_spans(
    lengths: np.ndarray, counts: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return section start and end offsets in the concatenated texts, given each text's section count."""
    offsets = sizes_to_offsets(np.minimum(lengths, text_offsets[-1]))
    first_idx = sizes_to_offsets(counts)[:-1]
    starts = offsets[:-1] + np.repeat(text_offsets[:-1] - offsets[first_idx], counts)
    starts = np.minimum(starts, np.repeat(text_offsets[1:], counts))
    return starts, np.append(starts[1:], text_offsets[-1])


def _join_spans(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    anchor: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the tokens assigned to each section and the tokens that cross its boundaries.

    Both inputs are sorted, so a section's matching tokens form a contiguous range found by binary search.
    """
    anchor_positions = token_starts + (
        np.maximum(token_ends - token_starts - 1, 0) * anchor >> 1
    )
    n_assigned = np.searchsorted(anchor_positions, ends) - np.searchsorted(
        anchor_positions, starts
    )
    n_overlapping = np.searchsorted(token_starts, ends) - np.searchsorted(
        token_ends, starts, "right"
    )
    n_contained = np.searchsorted(token_ends, ends, "right") - np.searchsorted(
        token_starts, starts
    )
    return n_assigned, np.where(
        starts < ends, n_overlapping - np.maximum(n_contained, 0), 0
    )
