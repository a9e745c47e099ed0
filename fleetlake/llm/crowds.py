"""Skew-tolerant grouping by content, where one chunk, line or fingerprint may make up a third of the corpus."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.batches import group_start_mask
from fleetlake.operators.joins import lookup_join
from fleetlake.tuning import BLOCK_ROWS
from fleetlake.workspace import materialize_and_count

# Bucket sizes are estimated by sampling about this many members per block of rows.
_SAMPLES_PER_BLOCK = 64


def mark_batch_duplicates(
    occurrences: pa.RecordBatch, position_cols: Sequence[str]
) -> pa.RecordBatch:
    """Return the distinct occurrences in a batch, with duplicate digests flagged.

    ``is_repeat`` is set if the ``digest`` occurs at an earlier position in the batch, and ``is_repeated`` if at a later one.
    """
    ordered = occurrences.sort_by(
        [(column, "ascending") for column in ("digest", *position_cols)]
    )
    distinct = ordered.filter(group_start_mask(ordered, ["digest", *position_cols]))
    is_repeat = ~group_start_mask(distinct, ["digest"])
    marked = distinct.append_column("is_repeat", pa.array(is_repeat))
    return marked.append_column("is_repeated", pa.array(np.roll(is_repeat, -1)))


def mark_corpus_duplicates(
    occurrences: DataFrame, position_cols: Sequence[str]
) -> DataFrame:
    """Extend ``mark_batch_duplicates`` across batches, so ``is_repeat`` is false for exactly one row per ``digest``.

    Known duplicates are salted by position. Only the first occurrences from each batch are compared, so
    no window partition has more rows than there are batches, however frequent a digest is. An occurrence
    found at the same position in two batches is returned once, with ``is_repeated`` set.

    Partitioning depends on a row's batch, so the batches must come from ``corpus.select_deterministic_texts``.
    """
    salt = F.when(F.col("is_repeat"), F.xxhash64(*position_cols))
    digest_window = Window.partitionBy("digest", salt).orderBy(*position_cols)
    is_repeated = F.col("is_repeated") | F.isnotnull(
        F.lead("is_repeat").over(digest_window)
    )
    rank_cols = {
        "rank": F.rank().over(digest_window),
        "number": F.row_number().over(digest_window),
    }
    return (
        occurrences.withColumns(rank_cols | {"is_repeated": is_repeated})
        .filter(F.col("rank") == F.col("number"))
        .withColumn("is_repeat", F.col("is_repeat") | (F.col("rank") > 1))
        .select(occurrences.columns)
    )


def split_skewed_buckets(entries: DataFrame, member_col: str) -> DataFrame:
    """Salt skewed buckets by adding ``parts`` (splits per ``bucket``) and ``part`` (assigned by hashing ``member_col``).

    Each part has at most about ``BLOCK_ROWS`` entries. Bucket sizes are estimated from a sample, which
    can affect the number of splits but never a bucket's contents.
    """
    block_rows = BLOCK_ROWS.of(entries)
    sample_step = max(1, block_rows // _SAMPLES_PER_BLOCK)
    skewed_buckets, skewed_count = materialize_and_count(
        entries.filter(F.pmod(F.xxhash64(member_col), F.lit(sample_step)) == 0)
        .groupBy("bucket")
        .agg(F.ceil(F.count("*") * sample_step / block_rows).cast("int").alias("parts"))
        .filter(F.col("parts") > 1)
    )
    n_parts = F.coalesce("parts", F.lit(1))
    joined = lookup_join(entries, skewed_buckets, ["bucket"], skewed_count)
    return joined.withColumns(
        {"parts": n_parts, "part": F.pmod(F.hash("bucket", member_col), n_parts)}
    )
