"""File utilities for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _open(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no file system API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories, excluding hidden ones such as commit logs."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (
        entry.getPath().getName()
        for entry in fs.listStatus(hadoop_path)
        if entry.isDirectory()
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    fs, hadoop_path = _open(spark, path)
    if fs.isFile(hadoop_path):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        path = f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
    return spark.readStream.schema(schema).options(**options).parquet(path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def make_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    fs.createNewFile(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file. Return an empty string if it does not exist."""
    fs, hadoop_path = _open(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing content."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map the URI of each file directly under ``path`` to its size, excluding hidden files such as markers."""
    fs, hadoop_path = _open(spark, path)
    entries = (entry for entry in fs.listStatus(hadoop_path) if entry.isFile())
    data_files = (
        entry
        for entry in entries
        if not entry.getPath().getName().startswith(("_", "."))
    )
    return {entry.getPath().toUri().toString(): entry.getLen() for entry in data_files}


class ManagedOutputFolder:
    """A new output directory owned by this run. These are the only directories the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        self._file_system, self._location = _open(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)

    def publish_as(self, path: str) -> None:
        """Atomically rename the output to ``path`` so that readers never see a partial write."""
        target = _open(self._spark, path)[1]
        if self._file_system.exists(target) or not self._file_system.rename(
            self._location, target
        ):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Delete the directory on application exit, since lazily evaluated DataFrames may read it until then."""
        self._file_system.deleteOnExit(self._location)
