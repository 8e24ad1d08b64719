"""Helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from martwright.queries.equivalents import standalone_sql
from martwright.sources.inputs import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def _sort_rows(rows) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the rows of ``sql`` run on the tables in ``data_dir``. It may use the shared views."""
    return _connect(data_dir).execute(standalone_sql(sql)).fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match those of ``sql`` run on the tables in ``data_dir``."""
    connection = _connect(data_dir)
    sql_schema = connection.execute(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in sql_schema
    ]
    assert actual_df.dtypes == expected_dtypes

    actual = _sort_rows(actual_df.collect())
    expected = _sort_rows(connection.execute(sql).fetchall())
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not all(map(_values_match, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, such as (Spark, SQL): {mismatches[:3]}"
    assert len(actual) == len(expected)
