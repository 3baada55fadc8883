"""Helpers for running SQL against a snapshot and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "feed_landing",
    "head_polls",
    "backfill_requests",
    "raw_comics",
    "mart_comics",
    "mart_dates",
    "mart_facts",
)

_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def run_sql(folder: Path | str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        duckdb_types = (str(dtype).lower() for dtype in result.types)
        spark_types = [_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types]
        return list(zip(result.columns, spark_types)), result.fetchall()


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(folder, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
