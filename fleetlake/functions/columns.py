"""Small helpers for cleaning, ordering and combining columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.feeds import INCIDENT_TYPES, MAX_SPEED_KMH, SENSOR_RANGES


def expand_struct(struct: Column) -> Column:
    """Expand the fields of ``struct`` into columns. A null struct produces a row of nulls.

    With ``struct.*``, predicate pushdown inlines the struct expression into every downstream filter, so a
    parser would run once per predicate. A generator blocks the pushdown, so it runs once per row.
    """
    return F.inline(F.array(struct))


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null, using a predicate that can be pushed down to the Parquet scan."""
    return reduce(
        lambda left, right: left & right,
        (F.col(name).isNotNull() for name in col_names),
    )


def nulls_last_key(*col_names: str) -> Column:
    """Build a struct sort key that orders by each column in turn, ascending with nulls last."""
    key_parts = (
        (F.isnull(name).alias(f"{name}_is_null"), F.col(name)) for name in col_names
    )
    return F.struct(*(column for pair in key_parts for column in pair))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def normalize_category(col_name: str) -> Column:
    """Lowercase and trim a categorical column."""
    return F.trim(F.lower(col_name))


def measured(sensor: str) -> Column:
    """Return the sensor column with out-of-range values (error codes) replaced by null."""
    return F.when(F.col(sensor).between(*SENSOR_RANGES[sensor]), F.col(sensor))


def is_moving() -> Column:
    """Check whether ``speed`` is positive and within the valid range."""
    return (F.col("speed") > 0) & (F.col("speed") <= MAX_SPEED_KMH)


def is_incident() -> Column:
    """Check whether an emergency record reports an incident. Ticks without one contain the string ``None``."""
    return F.col("type").isin(*INCIDENT_TYPES)


def is_active() -> Column:
    """Check whether an emergency record's incident is still active."""
    return F.col("status") == "Active"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike ``createDataFrame``, this starts no Python workers."""
    struct_type = StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(expand_struct(F.lit(None).cast(struct_type)))
    structs = (F.struct(*map(F.lit, row)).cast(struct_type) for row in rows)
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
