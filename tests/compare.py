"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "map_elements",
    "elevation_points",
    "element_changes",
    "rise_requests",
    "map_areas",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, rounding floats in the sort key so tiny differences don't affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, ignoring order and tiny float differences."""

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, (int, float)):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-8
            )
        return actual_value == expected_value

    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same columns and rows as the reference SQL returns."""
    expected = run_sql(sql, data_dir)
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
