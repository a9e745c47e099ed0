"""Equi-joins that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.columns import union_all
from fleetlake.tuning import BLOCK_ROWS, BROADCAST_ROWS, SALT_BUCKETS
from fleetlake.workspace import materialize_and_count

# Keys are hash-partitioned across many small sketches so that no single task has to merge them all.
# Together, the sketches detect any key that accounts for more than about 0.1% of the rows.
_SKETCHES, _KEYS_PER_SKETCH = 64, 48


def co_partition(dfs: Sequence[DataFrame], keys: Sequence[str]) -> list[DataFrame]:
    """Repartition the DataFrames by ``keys`` so that later aggregations and joins on them reuse one shuffle.

    That shuffle has no map-side aggregation, so a top-k sketch first checks the keys for skew. If it
    finds a hot key, the DataFrames are returned unchanged and Spark aggregates before each shuffle.
    """
    hashes_df = union_all(df.select(F.xxhash64(*keys).alias("key_hash")) for df in dfs)
    top_keys_df = (
        hashes_df.groupBy(F.pmod("key_hash", F.lit(_SKETCHES)))
        .agg(F.expr(f"approx_top_k(key_hash, 1, {_KEYS_PER_SKETCH})").alias("top"))
        .select(F.inline("top"))
    )
    if top_keys_df.filter(F.col("count") > BLOCK_ROWS.of(hashes_df)).isEmpty():
        return [df.repartition(*keys) for df in dfs]
    return list(dfs)


def join_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
) -> DataFrame:
    """Perform a many-to-many join that distributes each skewed key across multiple tasks.

    A skewed key's rows are hashed into blocks, and each left block is joined to each right block
    exactly once. A left join splits only the left side, so that every left row is still compared with
    all of its matches. Both inputs are read twice, the first time only to count their keys.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"The keys {list(keys)} must have the same types on both sides")
    # Identify keys by their hash, which is compact and null-safe. Colliding keys are split the same way.
    key_hash = F.xxhash64(*keys).alias("key_hash")
    skewed_keys_df, skewed_key_count = materialize_and_count(
        _find_skewed_keys(left.select(key_hash), right.select(key_hash))
    )
    if not skewed_key_count:
        return left.hint("merge").join(right, list(keys), how)
    if how == "left":
        skewed_keys_df = skewed_keys_df.withColumn("right_parts", F.lit(1))

    def with_block_counts(df: DataFrame) -> DataFrame:
        if skewed_key_count <= BROADCAST_ROWS.of(df):
            return df.join(F.broadcast(skewed_keys_df), "key_hash", "left")
        return join_salted(skewed_keys_df.hint("merge"), df, ["key_hash"], "right")

    def assign_blocks(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        block_count, other_block_count = (
            F.coalesce(f"{side}_parts", F.lit(1)) for side in (this_side, other_side)
        )
        return with_block_counts(df.select("*", key_hash)).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), block_count).alias(f"{this_side}_part"),
            F.explode(F.sequence(F.lit(0), other_block_count - 1)).alias(
                f"{other_side}_part"
            ),
        )

    block_keys = ["left_part", "right_part"]
    # Force a sort-merge join: Spark's size estimates ignore ``explode``, so it could broadcast an oversized side.
    left_blocks_df = assign_blocks(left, "left", "right").hint("merge")
    return left_blocks_df.join(
        assign_blocks(right, "right", "left"), [*keys, *block_keys], how
    ).drop(*block_keys)


def _find_skewed_keys(left_keys_df: DataFrame, right_keys_df: DataFrame) -> DataFrame:
    """Return keys exceeding ``BLOCK_ROWS`` on either side, with block counts ``left_parts`` and ``right_parts``."""

    def count_blocks(is_on_side: Column) -> Column:
        return F.greatest(
            F.ceil(F.count_if(is_on_side) / BLOCK_ROWS.of(left_keys_df)), F.lit(1)
        )

    is_left = F.col("is_left")
    block_pair_count = F.col("left_parts") * F.col("right_parts")
    return (
        left_keys_df.withColumn("is_left", F.lit(True))
        .union(right_keys_df.withColumn("is_left", F.lit(False)))
        .groupBy("key_hash")
        .agg(
            count_blocks(is_left).alias("left_parts"),
            count_blocks(~is_left).alias("right_parts"),
        )
        .filter(block_pair_count > 1)
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], max_lookup_rows: int
) -> DataFrame:
    """Left join to a narrow lookup table known to have at most ``max_lookup_rows`` rows.

    A small table is broadcast to avoid shuffling ``df``. A larger one is joined in blocks.
    """
    if max_lookup_rows <= BROADCAST_ROWS.of(df):
        return df.join(F.broadcast(lookup_df), list(keys), "left")
    return join_in_blocks(df, lookup_df, keys, "left")


def filter_by_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi-join ``df`` to ``keys``, broadcasting the keys to avoid a shuffle if ``key_count`` is small."""
    return df.join(
        F.broadcast(keys) if key_count <= BROADCAST_ROWS.of(df) else keys,
        keys.columns,
        "left_semi",
    )


def join_salted(
    few: DataFrame,
    many: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "right"] = "inner",
) -> DataFrame:
    """Perform a salted join, hashing ``many`` into ``SALT_BUCKETS`` buckets and replicating ``few`` to each."""
    salt_count = SALT_BUCKETS.of(many)
    replicated_df = few.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salt_count - 1)))
    )
    salted_df = many.withColumn(
        "salt", F.pmod(F.xxhash64(*many.columns), F.lit(salt_count)).cast("int")
    )
    return replicated_df.join(salted_df, [*keys, "salt"], how).drop("salt")
