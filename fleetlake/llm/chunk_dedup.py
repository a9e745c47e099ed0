"""Substring deduplication by content-defined chunking (Xia et al., "Ddelta", 2014).

1. A rolling gear hash is computed over the bytes of a text, and chunks end where its top bits are zero.
   A boundary depends only on the few preceding bytes, so a passage produces the same chunks at any
   offset, and an insertion changes only the chunks around it.
2. Chunks are deduplicated by digest, and consecutive duplicate chunks in a document are merged into runs.
3. Passages rarely align with chunk boundaries, so each run is extended in both directions for as long
   as the surrounding bytes match those around the first occurrence of its first or last chunk.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlake.functions.arrays import let
from fleetlake.llm.corpus import (
    DOCUMENT_KEY,
    bulk_settings,
    document_key,
    id_column,
    select_deterministic_texts,
    text_column,
)
from fleetlake.llm.crowds import mark_batch_duplicates, mark_corpus_duplicates
from fleetlake.llm.tasks import slice_batches, segment_positions
from fleetlake.operators.joins import join_in_blocks
from fleetlake.workspace import materialize

# One random 16-bit number per byte value. At this width, a byte is shifted out of the hash after 16 steps.
GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([value])) & 0xFFFF for value in range(256)],
    dtype=np.uint16,
)

_POSITION_KEY = (*DOCUMENT_KEY, "start")
_BOUNDARY_KEY = ("digest", "is_end")
_CHUNK_SCHEMA = "id_order LONG, text_hash LONG, start INT, size INT, digest LONG, is_repeat BOOLEAN, is_repeated BOOLEAN"
_SLICE_BYTES = 8 << 20
_WORD_START = re.compile(rb"(?<=\s)")
_MAX_WORD_BYTES = 24
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting and comparing chunks. The defaults give a boundary about every 32 bytes.

    A position is a candidate boundary if the top ``mask_bits`` of the hash are zero. It is accepted if it
    is at least ``min_bytes`` after the previous candidate. Chunks are capped at ``max_bytes``.

    Nearly every short phrase repeats in a large corpus, so each digest also covers enough of the following
    chunks to span ``telling_bytes``. Up to ``edge_bytes`` of context are compared at each run boundary.
    """

    mask_bits: int = 4
    min_bytes: int = 12
    max_bytes: int = 96
    telling_bytes: int = 56
    edge_bytes: int = 256

    def bounds(self, text: bytes) -> np.ndarray:
        """Return the start offset of each chunk, followed by the end offset of the last."""
        hashes = GEAR.take(np.frombuffer(text, np.uint8))
        # Doubling the window four times gives ``hash = (hash << 1) + GEAR[byte]`` at every position.
        for window in (1, 2, 4, 8):
            hashes[window:] += hashes[:-window] << window
        candidates = np.concatenate(
            [[0], np.flatnonzero(hashes < 1 << (16 - self.mask_bits)) + 1]
        )
        cuts = np.concatenate(
            [
                [0],
                candidates[1:][candidates[1:] - candidates[:-1] >= self.min_bytes],
                [len(text)],
            ]
        )
        chunk_counts = -((cuts[:-1] - cuts[1:]) // self.max_bytes)
        return np.append(
            np.repeat(cuts[:-1], chunk_counts)
            + segment_positions(chunk_counts) * self.max_bytes,
            len(text),
        )

    def chunks(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, hashed size and 64-bit digest of each chunk starting at least ``telling_bytes`` from the end."""
        bounds = self.bounds(text).astype(np.int32)
        starts = bounds[: bounds.searchsorted(len(text) - self.telling_bytes, "right")]
        ends = bounds.take(bounds.searchsorted(starts + self.telling_bytes))
        digests = [
            xxhash.xxh3_64_intdigest(text[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return starts, ends - starts, np.array(digests, dtype=np.uint64).view(np.int64)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 120, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages that already occur in an earlier document or earlier in the same document.

    A passage is an extended run of duplicate chunks that is at least ``min_bytes`` long. Shorter runs
    are treated as common phrases and kept. Removed spans are trimmed to word boundaries.

    Returns one row per input row with ``doc_id``, the remaining ``text`` and ``removed_spans``, whose
    ``start`` and ``end`` are code point offsets in the original text. Null text is returned as empty, and
    long texts are never truncated. Null and duplicate ids are ordered as described in ``corpus``, and
    duplicate rows all get the same result. Other columns are ignored. Empty input gives empty output.
    """
    with bulk_settings(docs):
        texts = select_deterministic_texts(docs)
        chunks = texts.mapInArrow(partial(_chunks, chunking), _CHUNK_SCHEMA)
        shared_chunks = materialize(
            mark_corpus_duplicates(chunks, _POSITION_KEY).filter(
                "is_repeat OR is_repeated"
            )
        )
        boundaries = materialize(
            _find_run_boundaries(shared_chunks.filter("is_repeat"))
        )
        first_occurrences = shared_chunks.filter(~F.col("is_repeat")).join(
            boundaries.select(*_BOUNDARY_KEY).distinct(), "digest"
        )
        contexts = materialize(
            _fetch_context_bytes(first_occurrences, texts, chunking.edge_bytes)
        )
        runs = materialize(
            join_in_blocks(boundaries, contexts, _BOUNDARY_KEY)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_list(F.struct("at", "beyond"))).alias("edges"))
        )
    return (
        docs.select(*document_key(), id_column(), text_column())
        .join(runs.hint("merge"), list(DOCUMENT_KEY), "left")
        .select("doc_id", "text", "edges")
        .mapInArrow(
            partial(_remove_duplicate_spans, min_bytes),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )


def _chunks(
    chunking: ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        starts, sizes, digests = zip(
            *map(chunking.chunks, batch["text"].cast(pa.binary()).to_pylist())
        )
        doc_keys = batch.select(DOCUMENT_KEY).take(
            np.repeat(np.arange(batch.num_rows), list(map(len, starts)))
        )
        columns = [*doc_keys.columns, *map(np.concatenate, (starts, sizes, digests))]
        yield mark_batch_duplicates(
            pa.record_batch(columns, [*_POSITION_KEY, "size", "digest"]), _POSITION_KEY
        )


def _find_run_boundaries(duplicates: DataFrame) -> DataFrame:
    """Return the offset (``at``) and ``digest`` at the start and end of each run of overlapping or adjacent chunks."""
    start = F.col("start")
    end = F.col("start") + F.col("size")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(start)
    run_start = F.when(F.lag(end, 1, -1).over(doc_window) < start, start)
    run_end = F.when(F.coalesce(F.lead(start).over(doc_window) > end, F.lit(True)), end)
    return (
        duplicates.withColumn(
            "sides", F.create_map(F.lit(False), run_start, F.lit(True), run_end)
        )
        .select(*DOCUMENT_KEY, "digest", F.explode("sides").alias("is_end", "at"))
        .filter(F.isnotnull("at"))
    )


def _fetch_context_bytes(
    boundaries: DataFrame, texts: DataFrame, max_bytes: int
) -> DataFrame:
    """Fetch up to ``max_bytes`` of context per chunk boundary. Boundaries are grouped so each text is shuffled only once."""

    def add_context(text: Column, boundary: Column) -> Column:
        after = F.substr(
            text, boundary["start"] + boundary["size"] + 1, F.lit(max_bytes)
        )
        size_before = F.least(boundary["start"], F.lit(max_bytes))
        before = F.substr(text, boundary["start"] - size_before + 1, size_before)
        return boundary.withField(
            "beyond", F.when(boundary["is_end"], after).otherwise(before)
        )

    by_doc = boundaries.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*_BOUNDARY_KEY, "start", "size")).alias("wanted")
    )
    contexts = let(
        F.col("text").cast("binary"),
        lambda text: F.transform(
            "wanted", lambda boundary: add_context(text, boundary)
        ),
    )
    return (
        texts.join(by_doc, list(DOCUMENT_KEY))
        .select(F.inline(contexts))
        .select(*_BOUNDARY_KEY, "beyond")
        .distinct()
    )


def _remove_duplicate_spans(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        results = [
            _remove_spans(
                text, _find_duplicate_spans(text, boundaries or [], min_bytes)
            )
            for text, boundaries in zip(
                batch["text"].cast(pa.binary()).to_pylist(), batch["edges"].to_pylist()
            )
        ]
        yield pa.record_batch(
            [batch["doc_id"], *map(list, zip(*results))], schema=_RESULT_SCHEMA
        )


def _find_duplicate_spans(
    text: bytes, boundaries: list[dict], min_bytes: int
) -> list[tuple[int, int]]:
    """Extend and merge the runs between sorted ``boundaries``, and return byte spans for those reaching ``min_bytes``."""
    runs = []
    for start_boundary, end_boundary in batched(boundaries, 2):
        (start, before), (end, after) = start_boundary.values(), end_boundary.values()
        start -= len(
            commonprefix(
                [before[::-1], text[max(start - len(before), 0) : start][::-1]]
            )
        )
        end += len(commonprefix([after, text[end : end + len(after)]]))
        while runs and runs[-1][1] >= start:
            prev_start, prev_end = runs.pop()
            start, end = min(start, prev_start), max(end, prev_end)
        runs.append((start, end))
    spans = (
        _trim_to_word_boundaries(text, start, end)
        for start, end in runs
        if end - start >= min_bytes
    )
    return [(start, end) for start, end in spans if start < end]


def _trim_to_word_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Trim a span to word boundaries, falling back to UTF-8 character boundaries if no whitespace is nearby."""

    def find_boundaries(low: int, high: int) -> list[int]:
        word_starts = [match.start() for match in _WORD_START.finditer(text, low, high)]
        return word_starts or [
            pos
            for pos in range(low, high + 1)
            if pos == len(text) or text[pos] & 0xC0 != 0x80
        ]

    if start:
        start = min(
            find_boundaries(start, min(start + _MAX_WORD_BYTES, end)), default=end
        )
    if text[end : end + 1].strip():
        end = max(
            find_boundaries(max(end - _MAX_WORD_BYTES, start), end), default=start
        )
    return start, end


def _remove_spans(
    text: bytes, byte_spans: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text with the spans removed, and the spans as code point offsets."""
    offsets = [0, *(offset for span in byte_spans for offset in span), len(text)]
    segments = [text[start:end].decode() for start, end in pairwise(offsets)]
    ends = np.cumsum([len(segment) for segment in segments]).tolist()
    return "".join(segments[::2]), list(zip(ends[::2], ends[1::2]))
