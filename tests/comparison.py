"""Helpers for comparing Spark results with their SQL definitions or with hand-computed expected rows."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO

import duckdb
from pyspark.sql import DataFrame

from sillon.schemas import SOURCE_SCHEMAS


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in records(df)]


def run_sql(sql: str, data_dir: str):
    """Run a SQL statement against a snapshot in DuckDB and return an Arrow table."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    exact_values, float_values = [], []
    for value in row:
        if isinstance(value, float) and math.isfinite(value):
            exact_values.append("")
            float_values.append(float(f"{value:.7g}"))
        else:
            exact_values.append(
                repr(value.astimezone(UTC) if isinstance(value, datetime) else value)
            )
    return exact_values, float_values


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple], tolerance=1e-9
) -> None:
    """Assert that rows are equal as multisets, allowing for floating-point error from summation order."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, wanted {expected_row} (of {len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(df, [tuple(row.values()) for row in expected.to_pylist()])


def plan_text(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final adaptive (AQE) plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
