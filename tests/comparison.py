"""Helpers for comparing a Spark DataFrame with DuckDB results or expected rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starloom.crosscheck import prepend_shared_ctes

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "FLOAT": "float",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each dataset registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query over a data directory and the shared CTEs, and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_shared_ctes(sql)).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
        assert_rows_equal(df, expected.fetchall())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point error."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows are not {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot change the row order."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
