"""Store a corpus as a single entropy-coded stream of token ids, in files that can be decoded in parallel.

The stream is range-partitioned into shards by ``doc_id``. Each shard is split into frames of whole
documents, and each frame into independent ``rans`` blocks. Parquet is only the container format, letting
Spark commit the files on any file system and split them on read. Directory layout:

``frames/shard=N/``
    One row per frame, in order: its ``start`` in the stream, the ``doc_ids`` and ``lengths`` of its
    documents, the encoded ``payload``, and the ``checkpoints`` and ``checksums`` of its blocks.
``frequencies/``
    The corpus-wide ``frequency`` of each ``id``, shared by all blocks. It is written
    last, so the output of an interrupted write cannot be read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm import rans
from fleetlake.llm.corpus import (
    DOCUMENT_KEY,
    bulk_settings,
    document_key,
    id_column,
    text_column,
)
from fleetlake.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    slice_batches,
    broadcast_cached_factory,
)
from fleetlake.llm.tokenizing import broadcast_encoder
from fleetlake.operators.joins import lookup_join
from fleetlake.workspace import materialize_and_count, scratch_folder

FRAME_TEXT_BYTES = 4 << 20

# Frames can be several megabytes, so Parquet must check the page size after every row.
_LARGE_ROWS = {
    "parquet.block.size": str(32 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_HEADER = ("shard", "start", "doc_ids", "lengths")
_PLAIN_FRAME = (
    "shard INT, start LONG, size LONG, doc_ids ARRAY<LONG>, lengths ARRAY<LONG>, ids BINARY,"
    " distinct_ids ARRAY<LONG>, counts ARRAY<LONG>"
)
_CODED_FRAME = (
    "shard INT, start LONG, doc_ids ARRAY<LONG>, lengths ARRAY<LONG>,"
    " payload BINARY, checkpoints ARRAY<LONG>, checksums ARRAY<LONG>"
)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Tokenize each row, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``path`` must not already contain token files. Null or empty text yields only ``end_id``, and text is
    never split or truncated. Null and duplicate ids are ordered as described in ``corpus``, and rows are
    not deduplicated. Other columns are ignored; empty input produces an empty stream.
    """
    spark = docs.sparkSession
    with bulk_settings(docs), scratch_folder(spark) as staging_path:
        _build_raw_frames(docs, vocabulary, end_id).write.options(
            **_LARGE_ROWS
        ).parquet(staging_path)
        frames = spark.read.schema(_PLAIN_FRAME).parquet(staging_path)
        table = _build_frequency_table(frames)
        encoded = _encode_frames(
            _with_global_offsets(frames), table
        ).sortWithinPartitions("shard", "start")
        encoded.write.options(**_LARGE_ROWS).partitionBy("shard").parquet(
            f"{path}/frames", compression="none"
        )
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/frequencies")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and ``ids`` as little-endian 32-bit integers.

    Frames are decoded map-side, without a shuffle. A corrupt block fails the job.
    """
    table = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("id")
    get_codec = broadcast_cached_factory(
        spark, rans.RansCodec, table["id"].to_numpy(), table["frequency"].to_numpy()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (frame for batch in batches for frame in batch.to_struct_array()):
            lengths, *block_meta = (
                frame[name].values.to_numpy()
                for name in ("lengths", "checkpoints", "checksums")
            )
            offsets = sizes_to_offsets(lengths)
            ids = get_codec().decode(
                rans.EncodedBlocks(frame["payload"].as_py(), *block_meta), offsets[-1]
            )
            doc_ids = frame["doc_ids"].values
            starts = frame["start"].as_py() + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": starts,
                    "ids": to_binary_array(ids, offsets),
                }
            )

    frames = spark.read.schema(_CODED_FRAME).parquet(f"{path}/frames")
    return frames.mapInArrow(decode_batches, "doc_id LONG, start LONG, ids BINARY")


def _build_raw_frames(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Build frames of uncompressed token ids and per-id counts, with ``start`` relative to the shard."""
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in slice_batches(batches, "text", FRAME_TEXT_BYTES):
            ids, offsets = get_encoder().ids_with_end(batch["text"], end_id)
            counts = np.bincount(ids)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "start": [start],
                    "size": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, batch.num_rows], batch["doc_id"]
                    ),
                    "lengths": [np.diff(offsets)],
                    "ids": [ids.astype(np.min_scalar_type(len(counts))).tobytes()],
                    "distinct_ids": [np.flatnonzero(counts)],
                    "counts": [counts[counts > 0]],
                }
            )
            start += len(ids)

    return (
        docs.select(*document_key(), id_column(), text_column())
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
        .mapInArrow(tokenize_batches, _PLAIN_FRAME)
    )


def _build_frequency_table(frames: DataFrame) -> pa.Table:
    """Build the codec's frequency table, which has at most one row per vocabulary id."""
    token_counts = (
        frames.select(F.inline(F.arrays_zip("distinct_ids", "counts")))
        .groupBy(F.col("distinct_ids").alias("id"))
        .agg(F.sum("counts").alias("count"))
        .toArrow()
        .sort_by("id")
    )
    return pa.table(
        {
            "id": token_counts["id"],
            "frequency": rans.normalize_frequencies(token_counts["count"].to_numpy()),
        }
    )


def _with_global_offsets(frames: DataFrame) -> DataFrame:
    """Convert ``start`` to a global stream offset. The unpartitioned window processes only one row per shard."""
    shard_sizes = frames.groupBy("shard").agg(F.sum("size").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    offsets, shard_count = materialize_and_count(
        shard_sizes.select("shard", shard_offset.alias("origin"))
    )
    return lookup_join(frames, offsets, ["shard"], shard_count).withColumn(
        "start", F.col("origin") + F.col("start")
    )


def _encode_frames(frames: DataFrame, table: pa.Table) -> DataFrame:
    get_codec = broadcast_cached_factory(
        frames.sparkSession,
        rans.RansCodec,
        table["id"].to_numpy(),
        table["frequency"].to_numpy(),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in (
            batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
        ):
            id_buffer = frame["ids"][0].as_buffer()
            n_tokens = frame["size"][0].as_py()
            blocks = get_codec().encode(
                np.frombuffer(id_buffer, f"<u{id_buffer.size // n_tokens}")
            )
            header = {name: frame[name] for name in _HEADER}
            yield pa.record_batch(
                header | {name: [value] for name, value in blocks._asdict().items()}
            )

    return frames.select(*_HEADER, "ids", "size").mapInArrow(
        encode_batches, _CODED_FRAME
    )
