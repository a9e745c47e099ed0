"""Helpers for comparing Spark results with DuckDB or plain Python results, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
}


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the local time zone."""
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in frame.toArrow().columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_dicts(frame: DataFrame) -> list[dict]:
    """Like ``collect_rows``, but return each row as a dict keyed by column name."""
    return [dict(zip(frame.columns, row)) for row in collect_rows(frame)]


def plan_of(frame: DataFrame) -> str:
    """Return the physical plan as a string, since concurrent tests cannot capture what ``explain`` prints."""
    return frame._jdf.queryExecution().simpleString()


def great_circle_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    haversine = (
        math.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371.0088 * math.asin(math.sqrt(haversine))


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def query_duckdb(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the rows."""
    with database(data_dir) as connection:
        return connection.sql(sql).fetchall()


def _sort_key(row: Sequence) -> tuple:
    exact = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    rounded = [round(value, 5) for value in row if isinstance(value, float)]
    return [value is None for value in row], exact, rounded


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's result for ``sql``, and return the row count."""
    with database(data_dir) as connection:
        expected = connection.sql(sql)
        expected_schema = [
            (name, str(dtype)) for name, dtype in zip(expected.columns, expected.types)
        ]
        actual_schema = [(name, DUCKDB_TYPES[dtype]) for name, dtype in actual.dtypes]
        assert (
            actual_schema == expected_schema
        ), f"got {actual_schema}, wanted {expected_schema}"
        expected_rows = expected.fetchall()
    assert_same_rows(actual, expected_rows)
    return len(expected_rows)
