"""Pack tokenized documents into training sequences, splitting only those that exceed the capacity.

The corpus is treated as a single bin-packing problem, so no space is wasted at partition boundaries.
``bin_packing`` runs on the driver using only the length histogram. Spark then ranks the pieces within
each length and maps each rank to a sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.bin_packing import Pattern, pack_histogram
from fleetlake.llm.corpus import bulk_settings, id_column, text_column
from fleetlake.llm.tasks import to_binary_array, slice_batches, segment_positions
from fleetlake.llm.tokenizing import broadcast_encoder
from fleetlake.workspace import materialize

_SLICE_BYTES = 4 << 20
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split the result if it is longer than ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``
    and its ``ids`` as little-endian 32-bit integers. Only a document's first piece can be under capacity.

    Null or empty text yields one piece containing only ``end_id``. Rows are processed independently, so
    null ids and duplicates are preserved. Other columns are ignored; empty input produces empty output.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, doc_offsets = get_encoder().ids_with_end(batch["text"], end_id)
            doc_lengths = np.diff(doc_offsets)
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = segment_positions(piece_counts)
            end = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary_array(
                        ids, np.append(doc_offsets[row_idx] + start, len(ids))
                    ),
                }
            )

    texts = docs.select(id_column(), text_column())
    return texts.mapInArrow(
        tokenize_batches, "doc_id LONG, piece INT, start LONG, length LONG, ids BINARY"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack pieces contiguously into sequences of ``capacity``, adding ``sequence_id`` and ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns are
    passed through, except that existing ``sequence_id`` and ``offset`` columns are replaced. Ties in length
    are broken by ``doc_id`` and ``piece``, so the packing is independent of the input partitioning.
    Duplicate pieces are each assigned their own position.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), "length", "doc_id", "piece"
    )
    with bulk_settings(pieces):
        rows = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
    histogram = dict(rows.groupBy("length").count().collect())
    # Safe to broadcast: the capacity bounds the number of patterns and slots, regardless of the piece count.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(pack_histogram(histogram, capacity))
    )
    slot_rank = F.col("rank") - F.col("first_rank")
    return (
        _rank_within_length(rows, histogram)
        .join(F.broadcast(slots), "length")
        .filter((slot_rank >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", slot_rank, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + slot_rank % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_slot_table(packing: Mapping[Pattern, int]) -> pa.Table:
    """Build a lookup table with the rank range, first sequence and first offset for each length in each pattern."""
    slots, next_rank, next_sequence = [], Counter(), 0
    for pattern, num_bins in sorted(packing.items()):
        offset = 0
        for length, count in Counter(pattern).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_bins,
                    count,
                    next_sequence,
                    offset,
                )
            )
            next_rank[length] += count * num_bins
            offset += count * length
        next_sequence += num_bins
    return pa.table(
        list(np.array(slots, dtype=np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        _SLOT_COLUMNS,
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    To limit skew, the ``n`` pieces of each length are hashed into ``8 * isqrt(n)`` buckets (``hand``). One window
    ranks the wide rows within a bucket and another accumulates bucket counts, so window partitions stay O(sqrt(n)).
    """
    n_buckets = np.array(
        [
            8 * isqrt(histogram.get(length, 1))
            for length in range(max(histogram, default=0) + 1)
        ]
    )
    salted = df.withColumn(
        "hand",
        F.pmod(
            F.xxhash64("doc_id", "piece"), F.lit(n_buckets)[F.col("length").cast("int")]
        ),
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("hand")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "hand")
        .count()
        .select("length", "hand", bucket_offset.alias("origin"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "hand").orderBy("doc_id", "piece", "serial")
    )
    return salted.join(offsets.hint("merge"), ["length", "hand"]).withColumn(
        "rank", F.col("origin") + row_number - 1
    )
