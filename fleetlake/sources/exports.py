"""Export results to files for reporting tools."""

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlake.sources import files
from fleetlake.sources.lake import Lake

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# CSV follows RFC 4180: quotes are escaped by doubling, and backslashes and spaces are literal.
# Nulls are written as empty fields and empty strings as "".
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
    "json": _TIMESTAMP_OPTIONS,
    "parquet": {},
}

# Multiline CSV is not splittable, so file size determines read parallelism.
ROWS_PER_FILE = 1_000_000


def export(df: DataFrame, lake: Lake, name: str, file_format: str = "csv") -> DataFrame:
    """Write ``df`` under ``<root>/output/<name>``, superseding any previous export, and read it back.

    Each export is written as a new version and committed atomically, so a failed export leaves the last
    successful one in place and concurrent readers are unaffected. Reading the directory with Spark
    returns only the current export. Other tools can get the current file list from ``_manifest``.
    """
    versions = lake.output(name)
    path = versions.next_path()
    df.write.save(
        path,
        file_format,
        maxRecordsPerFile=ROWS_PER_FILE,
        **FORMAT_OPTIONS[file_format],
    )
    _commit_file_manifest(
        lake.spark, versions.root, files.list_data_files(lake.spark, path)
    )
    return read_export(lake.spark, path, df.schema, file_format)


def _commit_file_manifest(
    spark: SparkSession, output_dir: str, file_sizes: Mapping[str, int]
) -> None:
    """Commit the given files as the full contents of ``output_dir``.

    Uses the same file sink commit log format as a landed feed. A compact entry supersedes all earlier entries.
    """
    log_dir = f"{output_dir}/_spark_metadata"
    status = {
        "isDir": False,
        "modificationTime": 0,
        "blockReplication": 1,
        "blockSize": 1 << 27,
        "action": "add",
    }
    add_actions = (
        json.dumps({"path": path, "size": size, **status})
        for path, size in file_sizes.items()
    )
    temp_file = files.ManagedOutputFolder(spark, f"{log_dir}/.{uuid.uuid4().hex}")
    files.write_text(spark, temp_file.path, "\n".join(["v1", *add_actions]))
    temp_file.publish_as(
        f"{log_dir}/{len(files.list_data_files(spark, log_dir))}.compact"
    )
    files.write_text(
        spark, f"{output_dir}/_manifest", "".join(f"{path}\n" for path in file_sizes)
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "csv"
) -> DataFrame:
    """Read an export with the given schema. Malformed records raise an error instead of producing nulls."""
    options = {**FORMAT_OPTIONS[file_format], "mode": "FAILFAST"}
    if file_format == "csv":
        # Spark reads both empty fields and values equal to ``nullValue`` (default "") as null.
        # Use a unique sentinel so that empty strings stay distinct from nulls.
        options |= {"multiLine": "true", "nullValue": uuid.uuid4().hex}
    return spark.read.load(path, file_format, schema, **options).select(
        *(f"`{name}`" for name in schema.names)
    )
