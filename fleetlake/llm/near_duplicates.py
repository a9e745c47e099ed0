"""Near-duplicate document detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints that differ in at most ``d`` bits differ in at most ``d // m`` bits of one of their ``m``
segments. So each segment is the key of a hash table, and a fingerprint probes the small Hamming ball around
each of its segments. Two segments of 32 bits keep buckets small up to many billions of documents.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.corpus import (
    DOCUMENT_KEY,
    bulk_settings,
    document_key,
    id_column,
    select_keyed_rows,
    text_column,
)
from fleetlake.llm.crowds import split_skewed_buckets
from fleetlake.llm.simhash import majority_bits
from fleetlake.llm.tasks import slice_batches
from fleetlake.operators.graphs import min_component_labels, with_connected_components
from fleetlake.operators.joins import join_in_blocks, lookup_join
from fleetlake.workspace import materialize, materialize_and_count

HASH_SEED = 42

_FINGERPRINT_SCHEMA = "id_order LONG, text_hash LONG, doc_id LONG, fingerprint LONG"
_SLICE_BYTES = 1 << 20


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3, num_segments: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    The fingerprint is the bitwise majority of the XXH64 hashes of all shingles of ``shingle_size`` words,
    after ASCII lowercasing; shorter texts form a single shingle. Fingerprints within a Hamming distance of
    ``max_distance`` are linked, and each connected component is labeled with its smallest id.
    ``num_segments`` affects only performance.

    Null texts and texts without words get a fingerprint of zero and are linked as usual. Texts are
    never truncated. Duplicate rows and rows with a null id are also assigned a group, whose ``component_id``
    is null only if no member has an id. Other columns are ignored. Empty input produces empty output.
    """
    with bulk_settings(docs):
        members = _with_groups(docs, shingle_size, max_distance, num_segments)
        groups = members.groupBy("component").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("size")
        )
        duplicate_groups, group_count = materialize_and_count(
            groups.filter(F.col("size") > 1).drop("size")
        )
        labeled = lookup_join(members, duplicate_groups, ["component"], group_count)
    return labeled.select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3, num_segments: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The first document in the order described in ``corpus`` is kept. If it has several rows, only one is returned.
    """
    with bulk_settings(docs):
        members = _with_groups(docs, shingle_size, max_distance, num_segments)
    first_keys = (
        members.groupBy("component")
        .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("first"))
        .select("first.*")
    )
    return (
        select_keyed_rows(docs)
        .join(first_keys, list(DOCUMENT_KEY), "left_semi")
        .dropDuplicates(list(DOCUMENT_KEY))
        .select("row.*")
    )


def _with_groups(
    docs: DataFrame, shingle_size: int, max_distance: int, num_segments: int
) -> DataFrame:
    """Return each row's document key, ``doc_id``, ``fingerprint`` and ``component``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            hashes = [
                _shingle_hashes(text, shingle_size)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            fingerprints = majority_bits(
                np.concatenate(hashes), np.array(list(map(len, hashes)))
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints.view(np.int64))
            )

    texts = docs.select(*document_key(), id_column(), text_column())
    members = materialize(texts.mapInArrow(fingerprint_batches, _FINGERPRINT_SCHEMA))
    distinct_fingerprints = materialize(members.select("fingerprint").distinct())
    return with_connected_components(
        members,
        "fingerprint",
        find_hamming_edges(distinct_fingerprints, max_distance, num_segments),
    )


def _shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, num_segments: int
) -> DataFrame:
    """Return ``src, dst`` edges that form the same components as all fingerprint pairs within ``max_distance`` bits.

    Each probe fetches a bucket as one row, or one row per part for skewed buckets. Verified matches are
    reduced to a spanning forest within the task, so pairs are never materialized as rows.
    """
    if not 2 <= num_segments <= 64:
        raise ValueError("A fingerprint is cut into 2 to 64 segments")
    fingerprint = F.col("fingerprint")

    def explode_segments(df: DataFrame) -> DataFrame:
        return df.select(
            fingerprint,
            F.inline(
                F.array(*_segment_probes(fingerprint, max_distance, num_segments))
            ),
        )

    hash_tables = materialize(
        split_skewed_buckets(explode_segments(fingerprints).drop("ball"), "fingerprint")
        .groupBy("bucket", "part")
        .agg(F.collect_list(fingerprint).alias("members"))
    )
    # Fingerprints are tiny on disk but each expands to dozens of probes, so file splits alone give too few partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    probes = (
        explode_segments(fingerprints.repartition(num_partitions, fingerprint))
        .select(
            fingerprint, F.col("bucket").alias("own"), F.explode("ball").alias("flips")
        )
        .withColumn("bucket", F.col("own").bitwiseXOR(F.col("flips")))
        .filter(F.col("bucket") <= F.col("own"))
        .select("bucket", fingerprint)
    )
    matches = F.filter(
        "members",
        lambda member: F.bit_count(member.bitwiseXOR(fingerprint)).between(
            1, max_distance
        ),
    )
    return (
        join_in_blocks(probes, hash_tables, ["bucket"])
        .select(fingerprint, matches.alias("matches"))
        .filter(F.size("matches") > 0)
        .mapInArrow(_spanning_forest, "src LONG, dst LONG")
    )


def _segment_probes(
    fingerprint: Column, max_distance: int, num_segments: int
) -> Iterator[Column]:
    """Yield the ``bucket`` and the XOR masks of the Hamming ``ball`` for each segment that must be searched."""
    for segment, (low, high) in enumerate(
        pairwise(64 * i // num_segments for i in range(num_segments + 1))
    ):
        # To fall outside every Hamming ball, two fingerprints must differ in at least ``max_distance + 1`` bits.
        radius = (max_distance - segment) // num_segments
        bits = [1 << bit for bit in range(high - low)]
        xor_masks = [
            sum(flipped)
            for distance in range(radius + 1)
            for flipped in combinations(bits, distance)
        ]
        if xor_masks:
            bucket = F.shiftrightunsigned(fingerprint, low).bitwiseAND(sum(bits)) + (
                segment << 32
            )
            yield F.struct(
                bucket.alias("bucket"),
                F.lit(np.array(xor_masks, dtype=np.int64)).alias("ball"),
            )


def _spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), batch["matches"].value_lengths()
        )
        nodes, endpoints = np.unique(
            np.concatenate([sources, batch["matches"].flatten()]), return_inverse=True
        )
        roots = nodes[min_component_labels(len(nodes), *np.split(endpoints, 2))]
        yield pa.record_batch({"src": nodes, "dst": roots}).filter(nodes != roots)
