"""Scratch space on storage shared by all executors, so intermediate results do not depend on a single node."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.files import ManagedOutputFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_checkpoint_dir()


@cache
def _get_local_checkpoint_dir() -> str:
    return tempfile.mkdtemp(prefix="fleetlake-")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/fleetlake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back.

    This truncates lineage in a way that survives executor loss, and gives Spark accurate size
    statistics for planning downstream joins. The files are deleted when the application exits.
    """
    spark = rows.sparkSession
    staging_dir = ManagedOutputFolder(spark, new_checkpoint_path(spark, "stage"))
    rows.write.parquet(staging_dir.path)
    staging_dir.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(staging_dir.path)


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique checkpoint path that is deleted after the ``with`` block, for long-running jobs."""
    scratch_dir = ManagedOutputFolder(spark, new_checkpoint_path(spark, "scratch"))
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.remove()


@contextmanager
def materialized_meanwhile(
    rows: DataFrame, partition_by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the ``with`` block, optionally partitioned by a column."""
    with scratch_folder(rows.sparkSession) as path:
        rows.write.parquet(path, partitionBy=partition_by)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
