"""The document model shared by all operators.

A document consists of an id and a text, with null text treated as empty. Documents are ordered by
id with nulls last, then by text hash. Rows with the same id and text are the same document.
"""

import re
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import temporary_settings
from fleetlake.sources.tables import table_path
from fleetlake.workspace import materialize

# The composite key that identifies and orders documents. Neither column is ever null.
DOCUMENT_KEY = ("id_order", "text_hash")

_MAX_ID_ORDER = 2**63 - 1
_SHUFFLE_PATTERN = re.compile(r"\bExchange ")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def id_column() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_column(name: str = "text") -> Column:
    """Return a column as valid UTF-8 text, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def document_key() -> list[Column]:
    """Return the expressions for the ``DOCUMENT_KEY`` columns."""
    return [
        F.coalesce(id_column(), F.lit(_MAX_ID_ORDER)).alias("id_order"),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text``."""
    return docs.select(*document_key(), text_column())


def select_deterministic_texts(docs: DataFrame) -> DataFrame:
    """Return ``select_keyed_texts`` with a row order that is stable across task retries after executor loss.

    File scans have a deterministic order. Shuffle output does not, so it is materialized first.
    """
    texts = select_keyed_texts(docs)
    return (
        materialize(texts)
        if _SHUFFLE_PATTERN.search(
            texts._jdf.queryExecution().executedPlan().toString()
        )
        else texts
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def bulk_settings(docs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily configure Spark for steps that scan the full corpus and materialize their results.

    A materialized step's shuffle files are never read again, so Spark can clean them up immediately.
    """
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    return temporary_settings(docs.sparkSession, settings)
