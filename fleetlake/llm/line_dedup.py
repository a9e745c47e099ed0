"""Fuzzy line-level deduplication, for boilerplate that repeats with small variations.

1. Deduplicate normalized lines exactly by digest, keeping the first occurrence.
2. Assign each distinct line to one bucket per block of its SimHash fingerprint. By the pigeonhole principle,
   fingerprints that differ in fewer bits than there are blocks always share a bucket.
3. Fetch text only for candidates with a close fingerprint in the same bucket, and verify their edit similarity.
4. This links near-duplicates cheaply, even in skewed buckets, but similar lines can have any two fingerprints.
   So search all unconnected lines of comparable length with ``chunk_index`` and ``edit_search``.
   This pass is exhaustive, and its cost is quadratic in the number of distinct lines.
5. Group verified matches into connected components and keep the first occurrence of each.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetlake.functions.arrays import let
from fleetlake.functions.batches import group_start_mask, rebatch_by_group
from fleetlake.functions.columns import union_all
from fleetlake.llm.chunk_index import ChunkIndex, select_rare_chunk_sizes
from fleetlake.llm.corpus import (
    DOCUMENT_KEY,
    bulk_settings,
    select_keyed_rows,
    select_deterministic_texts,
)
from fleetlake.llm.crowds import (
    mark_batch_duplicates,
    mark_corpus_duplicates,
    split_skewed_buckets,
)
from fleetlake.llm.edit_distance import allowed_edits, are_similar
from fleetlake.llm.edit_search import find_spanning_edges
from fleetlake.llm.line_fingerprints import (
    BLOCK_BITS,
    compute_fingerprints,
    normalize_lines,
)
from fleetlake.llm.tasks import sizes_to_offsets, slice_batches, segment_positions
from fleetlake.operators.graphs import with_connected_components
from fleetlake.operators.joins import lookup_join
from fleetlake.session import temporary_settings
from fleetlake.tuning import BLOCK_ROWS
from fleetlake.workspace import (
    materialize,
    materialize_and_count,
    materialized_meanwhile,
)

_POSITION_KEY = (*DOCUMENT_KEY, "line_number")
_PART_KEY = ("bucket", "part")
_TILE_KEY = (*_PART_KEY, "visit")
_LINE_SCHEMA = (
    "id_order LONG, text_hash LONG, line_number INT, length INT, digest BINARY, fingerprint ARRAY<INT>,"
    " is_repeat BOOLEAN, is_repeated BOOLEAN"
)
_SLICE_BYTES = 1 << 20
_BAND_SCHEMA = "band INT, shortest_variant LONG, longest LONG, groups ARRAY<LONG>, forms ARRAY<STRING>, cuts BINARY"
# Band capacity in characters per unit of ``BLOCK_ROWS``, and the minimum size counted for a line.
# A line is looked up once per band in its length range, so fuller bands mean fewer lookups.
_BAND_CHARS_PER_ROW = 4_000
_LEAST_LINE_CHARS = 125
# Each task indexes one band and probes it with the lines of this many bands.
_GUEST_BANDS_PER_TASK = 20
_FILE_PER_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
}
# Limit the number of band ranges, since each adds a join to the query plan.
_BAND_RUNS = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Thresholds for matching near-duplicate lines.

    Two lines match if their normalized texts have an edit similarity of at least ``min_similarity``.
    Pairs whose fingerprints agree in one of the ``blocks`` and differ in at most ``max_bit_share``
    of all bits are compared first, which does not affect the result.
    """

    min_similarity: float = 0.8
    blocks: int = 6
    max_bit_share: float = 0.25

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the fingerprint pairs within the Hamming distance threshold."""
        return (
            np.bitwise_count(left ^ right).sum(axis=1)
            <= self.max_bit_share * self.blocks * BLOCK_BITS
        )


def remove_repeated_lines(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    removed_column: str | None = None,
) -> DataFrame:
    """Deduplicate equal or similar lines across the corpus, keeping the first of each connected component.

    All rows and columns are returned, with ``text`` reduced to the retained lines, possibly none.
    If ``removed_column`` is given, it lists the zero-based numbers of the removed lines.

    Null texts, empty texts and lines containing only ASCII whitespace and punctuation are always kept.
    Lines are never truncated for comparison. Null and duplicate ids are ordered as described in ``corpus``,
    and duplicate rows all get the same result as a single row. Empty input produces empty output.
    """
    with bulk_settings(docs):
        texts = select_deterministic_texts(docs)
        lines = mark_corpus_duplicates(
            texts.mapInArrow(partial(_fingerprint_lines, likeness), _LINE_SCHEMA),
            _POSITION_KEY,
        )
        lines = materialize(
            lines.drop("digest", "is_repeated").withColumn(
                "line", F.monotonically_increasing_id()
            )
        )
        distinct_lines = lines.filter(~F.col("is_repeat"))
        candidates = materialize(
            _with_text(_find_candidates(distinct_lines, likeness), texts)
        )
        labeled = distinct_lines.join(
            _with_components(candidates, likeness).select("line", "component"),
            "line",
            "left",
        )
        labeled = materialize(
            labeled.select(
                *_POSITION_KEY, "length", F.coalesce("component", "line").alias("group")
            )
        )
        grouped = with_connected_components(
            labeled, "group", _find_remaining_edges(labeled, texts, likeness)
        )
        first_lines = (
            grouped.groupBy("component")
            .agg(F.min(F.struct(*_POSITION_KEY)).alias("first"))
            .select("first.*")
        )
        near_duplicates = labeled.select(*_POSITION_KEY).join(
            first_lines, list(_POSITION_KEY), "left_anti"
        )
        duplicates = (
            lines.filter("is_repeat").select(*_POSITION_KEY).union(near_duplicates)
        )
        removals = materialize(
            duplicates.groupBy(*DOCUMENT_KEY).agg(
                F.collect_list("line_number").alias("removed")
            )
        )

    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        _remove_lines(F.col("row.text"), F.col("removed"))
    )
    row = F.col("row").withField("text", text)
    if removed_column:
        row = row.withField(
            removed_column, F.sort_array(F.coalesce("removed", F.array()))
        )
    return (
        select_keyed_rows(docs)
        .join(removals, list(DOCUMENT_KEY), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(retained_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return let(F.split(text, "\n"), join_retained_lines)


def _fingerprint_lines(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the position, digest and fingerprint of every line that is non-empty after normalization."""
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        line_counts = doc_lines.value_lengths().to_numpy()
        lines = normalize_lines(doc_lines.flatten())
        non_empty = np.flatnonzero(pc.binary_length(lines))
        lines = lines.take(non_empty)
        blocks = (
            compute_fingerprints(lines, likeness.blocks, 1 - likeness.min_similarity)
            .view(np.int32)
            .ravel()
        )
        columns = [
            *batch.select(DOCUMENT_KEY)
            .take(np.repeat(np.arange(batch.num_rows), line_counts)[non_empty])
            .columns,
            pa.array(segment_positions(line_counts)[non_empty], pa.int32()),
            pc.utf8_length(lines),
            pa.array(
                map(xxhash.xxh3_128_digest, lines.view(pa.binary()).to_pylist()),
                pa.binary(),
            ),
            pa.ListArray.from_arrays(
                np.arange(len(lines) + 1) * likeness.blocks, blocks
            ),
        ]
        yield mark_batch_duplicates(
            pa.record_batch(
                columns, [*_POSITION_KEY, "length", "digest", "fingerprint"]
            ),
            _POSITION_KEY,
        )


def _fingerprint_blocks(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["fingerprint"]
        .flatten()
        .to_numpy()
        .view(np.uint32)
        .reshape(batch.num_rows, -1)
    )


def _find_candidates(lines: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the lines that may have a near-duplicate, with the bucket parts to search in ``seats``."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _PART_KEY):
            blocks = _fingerprint_blocks(batch)
            part_ids = np.append(np.cumsum(group_start_mask(batch, _PART_KEY)), 0)
            # Keep every line of a split bucket, since its match may be in another part.
            is_candidate = batch["parts"].to_numpy() > 1
            left = np.flatnonzero(~is_candidate)
            for offset in count(1):
                left = left[part_ids[left] == part_ids[left + offset]]
                if not left.size:
                    break
                matched = left[likeness.are_close(blocks[left], blocks[left + offset])]
                is_candidate[matched] = is_candidate[matched + offset] = True
            yield batch.drop_columns("fingerprint").filter(is_candidate)

    blocks = lines.select(
        "line", "fingerprint", F.posexplode("fingerprint").alias("block", "bits")
    )
    bucket = F.col("bits").cast("long") * likeness.blocks + F.col("block")
    entries = split_skewed_buckets(
        blocks.select(bucket.alias("bucket"), "line", "fingerprint"), "line"
    )
    bucket_assignments = (
        entries.repartition(*_PART_KEY)
        .sortWithinPartitions(*_PART_KEY)
        .mapInArrow(filter_candidates, entries.drop("fingerprint").schema.toNullable())
        .groupBy("line")
        .agg(F.collect_list(F.struct(*_PART_KEY, "parts")).alias("seats"))
    )
    return lines.drop("is_repeat").join(materialize(bucket_assignments), "line")


def _with_text(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each line's ``text``, splitting each document only once."""

    def attach_text(doc_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField("text", doc_lines[line["line_number"]]),
        )

    lines_by_doc = lines.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*lines.columns)).alias("wanted")
    )
    matched_docs = texts.join(lines_by_doc, list(DOCUMENT_KEY)).dropDuplicates(
        list(DOCUMENT_KEY)
    )
    return matched_docs.select(F.inline(let(F.split("text", "\n"), attach_text)))


def _with_components(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Add each line's connected ``component``.

    Lines are first compared within each bucket part. A large near-duplicate cluster is split differently
    in each bucket, so this pass connects nearly all of it. Lines outside a bucket's largest
    component are then replicated to all of its parts, so no edge is missed.
    """

    def explode_buckets(lines: DataFrame, group_column: str) -> DataFrame:
        return lines.select(
            "line",
            F.col(group_column).alias("group"),
            "fingerprint",
            "text",
            F.inline("seats"),
        )

    within_parts = explode_buckets(candidates, "line").withColumn("visit", F.lit(0))
    grouped = with_connected_components(
        candidates, "line", _find_verified_edges(within_parts, likeness)
    )

    skewed_entries = explode_buckets(grouped, "component").filter(F.col("parts") > 1)
    num_salts = F.ceil(
        (F.sum("count") - F.max("count")) / BLOCK_ROWS.of(skewed_entries)
    ).cast("int")
    unresolved_buckets, unresolved_count = materialize_and_count(
        skewed_entries.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("group", "count").alias("largest"), num_salts.alias("visits"))
        .filter(F.col("visits") > 0)
    )
    if not unresolved_count:
        return grouped

    line_salt = F.pmod(F.hash("line"), "visits").alias("visit")
    all_salts, all_parts = (
        F.sequence(F.lit(0), F.col(count_column) - 1)
        for count_column in ("visits", "parts")
    )
    own_part_tiles = F.transform(
        all_salts, lambda salt: F.struct("part", salt.alias("visit"))
    )
    cross_part_tiles = F.transform(
        all_parts, lambda part: F.struct(part.alias("part"), line_salt)
    )
    tiles = F.when(F.col("group") == F.col("largest"), own_part_tiles).otherwise(
        F.concat(own_part_tiles, cross_part_tiles)
    )
    across_parts = (
        lookup_join(skewed_entries, unresolved_buckets, ["bucket"], unresolved_count)
        .filter(F.isnotnull("visits"))
        .select("bucket", "group", "fingerprint", "text", F.inline(tiles))
    )
    return with_connected_components(
        grouped, "component", _find_verified_edges(across_parts, likeness)
    )


def _find_verified_edges(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``src, dst`` edges between groups that have near-duplicate lines in the same tile."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, _TILE_KEY):
            groups, blocks, texts = (
                rows["group"].to_numpy(),
                _fingerprint_blocks(rows),
                normalize_lines(rows["text"]).to_pylist(),
            )
            edges = [
                edge
                for start, end in pairwise(
                    [*np.flatnonzero(group_start_mask(rows, _TILE_KEY)), rows.num_rows]
                )
                for edge in _find_spanning_edges(
                    groups[start:end].copy(),
                    blocks[start:end],
                    texts[start:end],
                    likeness,
                )
            ]
            yield pa.record_batch(
                list(np.array(edges, dtype=np.int64).reshape(-1, 2).T), ["src", "dst"]
            )

    ordered = (
        tiles.select(*_TILE_KEY, "group", "fingerprint", "text")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    return ordered.mapInArrow(generate_edges, "src LONG, dst LONG")


def _find_spanning_edges(
    groups: np.ndarray, blocks: np.ndarray, texts: list[str], likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Merge near-duplicate ``groups`` in place, yielding one edge per merge. Pairs in the same group are skipped."""
    for line in range(1, len(texts)):
        candidates = np.flatnonzero(groups[:line] != groups[line])
        candidates = candidates[likeness.are_close(blocks[candidates], blocks[line])]
        while candidates.size:
            candidate = candidates[0]
            candidates = candidates[1:]
            if are_similar(texts[line], texts[candidate], likeness.min_similarity):
                yield groups[line], groups[candidate]
                groups[groups == groups[line]] = groups[candidate]
                candidates = candidates[groups[candidates] != groups[line]]


def _find_remaining_edges(
    lines: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``src, dst`` edges connecting all groups with similar lines, regardless of fingerprint.

    Each length band is searched against itself and bands of comparable length. Bands are materialized once
    and tasks read both sides from that copy, so disk usage and shuffle size do not grow with the number of pairs.
    """

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A reused worker retains Arrow pool memory from earlier tasks, which NumPy cannot use.
        pa.default_memory_pool().release_unused()
        indexed_band = None
        for shorter, longer in (
            pair for batch in batches for pair in zip(*batch.columns)
        ):
            if indexed_band != shorter["band"].as_py():
                indexed_band = shorter["band"].as_py()
                indexed_lines = shorter["forms"].values.to_pylist()
                indexed_groups = np.array(shorter["groups"].values)
                index = ChunkIndex(
                    indexed_lines, indexed_groups, likeness.min_similarity
                )
            normalized = longer["forms"].values.to_pylist()
            groups = np.array(longer["groups"].values)
            probe_start = 0
            candidates = index.shortlist(normalized, groups, longer["cuts"].as_py())
            if indexed_band != longer["band"].as_py():
                normalized = indexed_lines + normalized
                groups = np.concatenate([indexed_groups, groups])
                probe_start = len(indexed_lines)
            edges = list(
                find_spanning_edges(
                    normalized,
                    groups,
                    len(indexed_lines),
                    probe_start,
                    likeness.min_similarity,
                    candidates,
                )
            )
            yield pa.record_batch(
                list(np.array(edges, dtype=np.int64).reshape(-1, 2).T), ["src", "dst"]
            )

    with (
        materialized_meanwhile(_with_text(lines, texts)) as lines_with_text,
        materialized_meanwhile(
            _build_length_bands(lines_with_text, likeness), "band"
        ) as bands,
    ):
        pairs = _candidate_band_pairs(bands)
        with temporary_settings(lines.sparkSession, _FILE_PER_PARTITION_CONF):
            return materialize(pairs.mapInArrow(generate_edges, "src LONG, dst LONG"))


def _candidate_band_pairs(bands: DataFrame) -> DataFrame:
    """Return the ``shorter, longer`` band pairs that may contain similar lines, including self-pairs.

    Each range of bands is joined only to bands of comparable length, so few tasks read bands that cannot
    match. This requires collecting each band's length bounds to the driver.
    """

    def join_bands(index_bands: DataFrame, probe_bands: DataFrame) -> DataFrame:
        shorter = index_bands.drop("cuts").select(F.struct("*").alias("shorter"))
        longer = probe_bands.select(F.struct("*").alias("longer"))
        join_condition = F.expr(
            "shorter.band <= longer.band AND shorter.longest >= longer.shortest_variant"
        )
        return shorter.join(longer.hint("shuffle_replicate_nl"), join_condition)

    def build_range_pairs(band_range: tuple[Row, ...]) -> DataFrame:
        probe_range = [
            row
            for row in bounds
            if row.band >= band_range[0].band
            and row.shortest_variant <= band_range[-1].longest
        ]
        index_bands, probe_bands = (
            bands.filter(F.col("band").between(side[0].band, side[-1].band))
            for side in (band_range, probe_range)
        )
        return join_bands(
            index_bands,
            probe_bands.coalesce(ceil(len(probe_range) / _GUEST_BANDS_PER_TASK)),
        )

    bounds = sorted(bands.select("band", "shortest_variant", "longest").collect())
    if not bounds:
        return join_bands(bands, bands)
    # Schedule the longest lines first, since they are the slowest to compare.
    return union_all(
        map(
            build_range_pairs,
            reversed([*batched(bounds, ceil(len(bounds) / _BAND_RUNS))]),
        )
    )


def _build_length_bands(lines: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return one row per band with its normalized lines (``forms``), ``groups`` and ``cuts``, sorted by length.

    Bands are of equal size, so a common length may span several. Only a length histogram is collected to the driver.
    """

    def pack_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["band"]):
            for start, end in pairwise(
                [*np.flatnonzero(group_start_mask(batch, ["band"])), batch.num_rows]
            ):
                band = batch.slice(start, end - start).sort_by("length")
                lengths = band["length"].to_numpy().astype(np.int64)
                list_offsets = [0, band.num_rows]
                normalized = pa.concat_arrays(
                    [
                        normalize_lines(part["text"])
                        for part in slice_batches([band], "text", _SLICE_BYTES)
                    ]
                )
                columns = {
                    "band": band["band"][:1],
                    "shortest_variant": lengths[:1]
                    - allowed_edits(lengths[:1], likeness.min_similarity),
                    "longest": lengths[-1:],
                    "groups": pa.ListArray.from_arrays(list_offsets, band["group"]),
                    "forms": pa.ListArray.from_arrays(list_offsets, normalized),
                    "cuts": pa.array(
                        [
                            select_rare_chunk_sizes(
                                normalized.to_pylist(), likeness.min_similarity
                            )
                        ],
                        pa.binary(),
                    ),
                }
                yield pa.record_batch(columns)

    histogram = (
        lines.groupBy(F.col("length").cast("long").alias("length"))
        .count()
        .toArrow()
        .sort_by("length")
    )
    band_chars = BLOCK_ROWS.of(lines) * _BAND_CHARS_PER_ROW
    lengths = histogram["length"].to_numpy()
    counts = histogram["count"].to_numpy()
    sizes = np.maximum(lengths, _LEAST_LINE_CHARS)
    offsets = sizes_to_offsets(counts * sizes)
    # Hash each line to a slot for its length, then assign it to the band containing that slot's midpoint.
    slots = pa.table(
        {
            "length": lengths,
            "middle": offsets[:-1] + sizes // 2,
            "seats": counts,
            "size": sizes,
        }
    )
    band_id = F.floor(
        (F.col("middle") + F.pmod(F.xxhash64(*_POSITION_KEY), "seats") * F.col("size"))
        / band_chars
    )
    return (
        lookup_join(
            lines, lines.sparkSession.createDataFrame(slots), ["length"], len(slots)
        )
        .select(band_id.cast("int").alias("band"), "length", "group", "text")
        .repartitionById(int(offsets[-1] // band_chars + 1), "band")
        .sortWithinPartitions("band")
        .mapInArrow(pack_bands, _BAND_SCHEMA)
    )
