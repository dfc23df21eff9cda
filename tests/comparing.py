"""Helpers for comparing results regardless of row order, with a floating-point tolerance."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.sources.tables import TABLE_SCHEMAS


def connect_duckdb(tables_dir: str | Path):
    """Open a DuckDB connection with a view for each input table in the directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'")
    return connection


def as_rows(result) -> tuple[list[str], list[tuple]]:
    """Return the column names and rows of a Spark, pandas, Arrow or DuckDB result."""
    if isinstance(result, pd.DataFrame):
        result = pa.Table.from_pandas(result, preserve_index=False)
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return result.column_names, list(
            zip(*(column.to_pylist() for column in result.columns))
        )
    return list(result.columns), result.fetchall()


def as_pandas(result) -> pd.DataFrame:
    """Convert any supported result to a pandas DataFrame."""
    columns, rows = as_rows(result)
    return pd.DataFrame(rows, columns=columns)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results have the same columns, in order, and the same rows, in any order."""
    (columns, rows), (expected_columns, expected_rows) = as_rows(actual), as_rows(
        expected
    )
    assert (
        columns == expected_columns
    ), f"columns {columns}, expected {expected_columns}"
    _assert_same_multisets(columns, rows, expected_rows, tolerance)


def assert_rows(actual, expected_rows: list[tuple]) -> None:
    """Assert that a result contains exactly the expected rows, in any order."""
    _assert_same_multisets(*as_rows(actual), expected_rows, 1e-9)


def _assert_same_multisets(
    columns: list, rows: list, expected_rows: list, tolerance: float
) -> None:
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows, expected {len(expected_rows)}"
    for row, expected in zip(
        sorted(rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        matches = row == expected or all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected)
        )
        assert matches, f"{columns}\n     got {row}\nexpected {expected}"


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
