"""Assertion helpers for comparing results with expected rows and DuckDB queries."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from marquee.schemas import INPUT_TABLES


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir``; return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"create view {table} as from read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that the columns and rows match the DuckDB query, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_rows(result, expected)
    return len(expected)


def assert_rows(
    result: DataFrame | list, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, side), key=_sort_key) for side in (rows, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, (float, tuple))]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return exact_keys, float_keys, repr(row)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
