"""Find vehicles that cover nearly the same roads.

A device's *footprint* is the set of grid cells it has visited. Footprints are compared by Jaccard
similarity. Candidates come from MinHash locality-sensitive hashing (LSH), and every reported
similarity is exact.

A popular route puts thousands of devices in one bucket, so all-pairs comparison is avoided. The first
pass scores each device against one representative of each of its buckets, giving a lower bound on its
best similarity. The second pass searches whole buckets, but only for clearly better matches, using
bands long enough that the many moderately similar devices no longer collide with it.
"""

import json
import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import (
    CELL,
    encode_cell_id,
    grid_cell_columns,
    point_from_columns,
)
from fleetlake.operators.joins import join_in_blocks, lookup_join
from fleetlake.operators.points import positions
from fleetlake.workspace import materialize, materialize_and_count

_HASHES, _BANDS = 128, 32
# Each level's bands are sized to reach this recall for pairs at that level's similarity.
_LEVELS = (0.6, 0.7, 0.8, 0.9, 0.95)
_RECALL = 0.97


def find_similar_devices(
    vehicle_df: DataFrame,
    min_similarity: float = 0.5,
    tolerance: float = 0.1,
    min_cells: int = 5,
    cell_deg: float = 0.01,
) -> DataFrame:
    """Find a ``partner`` with at least ``min_similarity`` for each device with at least ``min_cells`` cells.

    With high probability, the match is within ``tolerance`` of the best similarity, provided the best
    is at least 0.6.
    """
    bitmaps_df = materialize(_build_footprint_bitmaps(vehicle_df, cell_deg))
    signatures_df = _minhash_signatures(bitmaps_df).filter(F.col("cells") >= min_cells)
    devices_df = materialize(
        signatures_df.select(
            "deviceId", "cells", _lsh_buckets(F.col("signature")).alias("buckets")
        )
    )
    buckets_df = devices_df.select(
        "deviceId", "cells", F.explode(F.flatten("buckets")).alias("bucket")
    )
    partner_buckets_df = buckets_df.select(
        "bucket",
        F.col("deviceId").alias("partner"),
        F.col("cells").alias("partner_cells"),
    )

    sampling_key = F.struct(F.xxhash64("bucket", "partner"), "partner", "partner_cells")
    bucket_summary_df = partner_buckets_df.groupBy("bucket").agg(
        F.min(sampling_key).alias("delegate"), F.count("*").alias("members")
    )
    representatives_df, representative_count = materialize_and_count(
        bucket_summary_df.filter(F.col("members") > 1).select(
            "bucket", "delegate.partner", "delegate.partner_cells"
        )
    )
    candidates_df = lookup_join(
        buckets_df, representatives_df, ["bucket"], representative_count
    )
    first_pass_df = materialize(
        _select_best_matches(_score_candidates(candidates_df, bitmaps_df))
    )

    threshold = F.greatest(F.col("similarity") + tolerance, F.lit(min_similarity))
    level_index = sum(
        (threshold >= similarity).cast("int") for similarity in _LEVELS[1:]
    )
    pending_df = devices_df.join(
        first_pass_df.select("deviceId", "similarity"), "deviceId", "left"
    ).filter(threshold < 1)
    probes_df = pending_df.withColumn(
        "bucket", F.explode(F.col("buckets")[level_index])
    ).drop("buckets")
    passes_size_filter = F.least("cells", "partner_cells") >= threshold * F.greatest(
        "cells", "partner_cells"
    )
    second_pass_df = _score_candidates(
        join_in_blocks(probes_df, partner_buckets_df, ["bucket"]).filter(
            passes_size_filter
        ),
        bitmaps_df,
    )
    return _select_best_matches(first_pass_df.unionByName(second_pass_df)).filter(
        F.col("similarity") >= min_similarity
    )


def _build_footprint_bitmaps(vehicle_df: DataFrame, cell_deg: float) -> DataFrame:
    """Encode footprints as one bitmap per device and visited ``patch`` of 8 x 8 cells, with one bit per cell."""
    y, x = map(F.col, CELL)
    cell_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), y.bitwiseAND(7) * 8 + x.bitwiseAND(7)
    )
    return (
        positions(vehicle_df)
        .select("deviceId", *grid_cell_columns(point_from_columns(), cell_deg))
        .groupBy(
            "deviceId",
            encode_cell_id(F.shiftright(y, 3), F.shiftright(x, 3)).alias("patch"),
        )
        .agg(F.bit_or(cell_mask).alias("bits"))
    )


def _minhash_signatures(bitmaps_df: DataFrame) -> DataFrame:
    """Compute each device's number of ``cells`` and MinHash ``signature``."""
    cells_df = bitmaps_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).filter(F.getbit("bits", "bit") == 1)
    minhash_sql = ", ".join(
        f"min(xxhash64(patch, bit, {seed}))" for seed in range(_HASHES)
    )
    return cells_df.groupBy("deviceId").agg(
        F.count("*").alias("cells"), F.expr(f"array({minhash_sql})").alias("signature")
    )


def _lsh_buckets(signature: Column) -> Column:
    """Return a signature's LSH buckets for each similarity level, with one hash per band."""
    rng = random.Random(0)
    band_lengths = (
        int(math.log(1 - (1 - _RECALL) ** (1 / _BANDS), level)) for level in _LEVELS
    )
    bands = [
        [rng.choices(range(_HASHES), k=length) for _ in range(_BANDS)]
        for length in band_lengths
    ]

    def hash_band(band: Column) -> Column:
        return F.xxhash64(F.transform(band, lambda index: signature[index]))

    bands_by_level = F.from_json(F.lit(json.dumps(bands)), "ARRAY<ARRAY<ARRAY<INT>>>")
    return F.transform(
        bands_by_level, lambda level_bands: F.transform(level_bands, hash_band)
    )


def _score_candidates(candidates_df: DataFrame, bitmaps_df: DataFrame) -> DataFrame:
    """Compute the exact Jaccard ``similarity`` of each distinct candidate pair, excluding self-matches."""
    pair_columns = ["deviceId", "cells", "partner", "partner_cells"]
    intersection_size = F.sum(
        F.bit_count(F.col("bits").bitwiseAND(F.col("partner_bits")))
    )
    pairs_df = materialize(
        candidates_df.filter(F.col("deviceId") != F.col("partner"))
        .select(*pair_columns)
        .distinct()
    )
    # The join on partner is skewed: a large bucket's representative is paired with all of its members.
    partner_bitmaps_df = bitmaps_df.toDF("partner", "patch", "partner_bits")
    return (
        join_in_blocks(
            pairs_df.join(bitmaps_df, "deviceId"),
            partner_bitmaps_df,
            ["partner", "patch"],
        )
        .groupBy(*pair_columns)
        .agg(
            (
                intersection_size
                / (F.col("cells") + F.col("partner_cells") - intersection_size)
            ).alias("similarity")
        )
        .drop("partner_cells")
    )


def _select_best_matches(pairs_df: DataFrame) -> DataFrame:
    best_df = pairs_df.groupBy("deviceId", "cells").agg(
        F.max(F.struct("similarity", "partner")).alias("best")
    )
    return best_df.select("deviceId", "cells", "best.partner", "best.similarity")
