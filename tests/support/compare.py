"""Helpers for comparing results from Spark, DuckDB and plain Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_records(frame: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return frame.toArrow().to_pylist()


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for table_path in Path(folder).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return connect_duckdb(folder).sql(sql).fetchall()


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(frame: DataFrame, folder: str, sql: str) -> None:
    expected = connect_duckdb(folder).sql(sql)
    assert frame.columns == list(expected.columns)
    assert_rows_equal(frame, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable[Sequence | dict]
) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalise_value,
                collect_records(rows) if isinstance(rows, DataFrame) else rows,
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalise_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalise_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _value_sort_key(value) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    return (
        1,
        tuple(map(_value_sort_key, value)) if isinstance(value, tuple) else value,
    )


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    return _value_sort_key(
        tuple(None if isinstance(value, float) else value for value in row)
    ), _value_sort_key(row)


def _values_match(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
