"""SparkSession helpers for the CLI and tests. The library works with any session."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike legacy INT96, this encoding has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The next two settings let a session's streaming queries share the codegen cache instead of recompiling.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Start with a small heap that grows on demand; size metaspace and the code cache for Spark's generated classes.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xms800m",
    "-Xmn400m",
    "-XX:MetaspaceSize=400m",
    "-XX:ReservedCodeCacheSize=512m",
)


def cluster_session(app_name: str = "fleetlake") -> SparkSession:
    """Get or create a session that takes its master and resources from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS)
        .getOrCreate()
    )


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session tuned for the given number of cores."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("fleetlake")
    return builder.config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    ).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a ``with`` block. Streams started in the block keep them for their lifetime."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
