"""SQL access to the lake: crawl its directories into a database, then query the tables by name.

``Database`` uses the Spark catalog, which persists across applications only when backed by a metastore.
``StoredCatalog`` stores its table definitions in files and does not require a metastore.
"""

import json
import logging
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.functions.columns import union_all
from fleetlake.session import temporary_settings
from fleetlake.sources import files
from fleetlake.sources.lake import Lake
from fleetlake.sources.versions import VersionStore

log = logging.getLogger(__name__)

_TABLE_DEFINITIONS_FILE = "tables.json"


def _table_folders(spark: SparkSession, data_root: str) -> dict[str, str]:
    names = (
        name
        for name in files.subfolders(spark, data_root)
        if re.fullmatch(r"\w+", name)
    )
    return {name: files.qualify_path(spark, f"{data_root}/{name}") for name in names}


def _read_merged_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the merged schema of the Parquet files at ``path``, or None if there is no data yet."""
    try:
        return spark.read.parquet(path, mergeSchema=True).schema
    except AnalysisException as error:
        if "schema" not in error.getMessage().lower():
            raise
        log.warning("Not registering %s, which holds no data yet", path)
        return None


@dataclass(frozen=True)
class Database:
    """A database of external tables. The underlying data is never moved, copied or deleted."""

    spark: SparkSession
    name: str

    @classmethod
    def of(cls, lake: Lake, name: str | None = None) -> "Database":
        """Get or create the lake's database. The default name is derived from the lake's root path."""
        name = name or f"lake_{uuid.uuid5(uuid.NAMESPACE_URL, lake.root).hex[:12]}"
        lake.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            args={"name": name, "folder": lake.catalog_root},
        )
        return cls(lake.spark, name)

    def _qualified(self, table_name: str) -> str:
        return f"`{self.name}`.`{table_name}`"

    def table(self, table_name: str) -> DataFrame:
        """Return a table's rows as of the last crawl."""
        return self.spark.table(self._qualified(table_name))

    def table_names(self) -> list[str]:
        """Return the sorted names of the registered tables."""
        tables = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def crawl(self, data_root: str) -> list[str]:
        """Register each directory under ``data_root`` as a table and return the table names.

        Safe to rerun: subsequent crawls pick up new directories, columns and rows.
        """
        return [
            name
            for name, path in _table_folders(self.spark, data_root).items()
            if self.register(name, path)
        ]

    def register(self, table_name: str, path: str) -> bool:
        """Create or update an external table over the Parquet data at ``path``. Return False if there is no data."""
        path = files.qualify_path(self.spark, path)
        schema = _read_merged_schema(self.spark, path)
        if schema is None:
            return False
        full_name = self._qualified(table_name)
        catalog = self.spark.catalog
        current_path, current_columns = (
            self._definition(full_name)
            if catalog.tableExists(full_name)
            else (None, set())
        )
        new_columns = StructType(
            [field for field in schema if field.simpleString() not in current_columns]
        )
        if current_path != path or len(current_columns) + len(new_columns) != len(
            schema
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {full_name}")
            catalog.createTable(
                full_name, path=path, source="parquet", mergeSchema="true"
            )
        elif new_columns:
            self.spark.sql(
                f"ALTER TABLE {full_name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        else:
            catalog.refreshTable(full_name)
        if any("=" in folder for folder in files.subfolders(self.spark, path)):
            catalog.recoverPartitions(full_name)
        return True

    def _definition(self, name: str) -> tuple[str, set[str]]:
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if details["Type"] != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table, so it is left alone"
            )
        columns = {field.simpleString() for field in self.spark.table(name).schema}
        return files.qualify_path(self.spark, details["Location"]), columns

    def sql(self, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
        """Run a SQL query against this database in the UTC time zone. ``args`` binds ``:name`` parameters."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.name)
        try:
            with temporary_settings(self.spark, {"spark.sql.session.timeZone": "UTC"}):
                return self.spark.sql(query, args=dict(args or {}))
        finally:
            catalog.setCurrentDatabase(previous_database)

    def describe(self) -> DataFrame:
        """Return one row per column of each table, including the table's row count."""
        return union_all(
            self._describe_table(table_name) for table_name in self.table_names()
        )

    def _describe_table(self, table_name: str) -> DataFrame:
        df = self.table(table_name)
        columns = [
            F.struct(
                F.lit(ordinal).alias("ordinal"),
                F.lit(name).alias("column_name"),
                F.lit(data_type).alias("data_type"),
            )
            for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
        ]
        row_count_df = df.agg(F.count("*").alias("table_rows"))
        return row_count_df.select(
            F.lit(table_name).alias("table_name"),
            F.inline(F.array(*columns)),
            "table_rows",
        )


class StoredCatalog:
    """A file-backed catalog of table names, schemas and paths, stored under ``<location>/<database>``."""

    def __init__(self, spark: SparkSession, location: str, database: str):
        if not re.fullmatch(r"\w+", database):
            raise ValueError(f"{database!r} is not a plain database name")
        self._spark = spark
        self._versions = VersionStore(spark, f"{location}/{database}")

    def exists(self) -> bool:
        """Return whether at least one crawl has completed."""
        return self._versions.exists()

    def definitions(self) -> dict[str, dict]:
        """Return the ``path`` and ``schema`` of each table as of the last crawl."""
        return json.loads(
            files.read_text(
                self._spark,
                f"{self._versions.current_path()}/{_TABLE_DEFINITIONS_FILE}",
            )
        )

    def crawl(self, data_root: str) -> list[str]:
        """Upsert a table definition per directory under ``data_root`` and return the names. Other tables are kept."""
        discovered_tables = {
            name: {"path": path, "schema": schema.jsonValue()}
            for name, path in _table_folders(self._spark, data_root).items()
            if (schema := _read_merged_schema(self._spark, path))
        }
        existing_tables = self.definitions() if self.exists() else None
        if (
            merged_tables := (existing_tables or {}) | discovered_tables
        ) != existing_tables:
            with self._versions.writing() as version_path:
                files.write_text(
                    self._spark,
                    f"{version_path}/{_TABLE_DEFINITIONS_FILE}",
                    json.dumps(merged_tables),
                )
        return list(discovered_tables)

    def open(self) -> SparkSession:
        """Create a UTC session with a temporary view over each table's current data."""
        session = self._spark.newSession()
        session.conf.set("spark.sql.session.timeZone", "UTC")
        for name, table in self.definitions().items():
            session.read.schema(StructType.fromJson(table["schema"])).parquet(
                table["path"]
            ).createTempView(f"`{name}`")
        return session
