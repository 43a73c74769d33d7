"""Helpers for building test data and comparing results against DuckDB."""

from __future__ import annotations

import csv
import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame

NAN = float("nan")


def passenger(passenger_id: int | None, **changes) -> tuple:
    """Build a synthetic passenger record from its ID, overriding fields with ``changes``."""
    n = passenger_id or 0
    record = {
        "passenger_id": passenger_id,
        "survived": int(n % 3 == 0),
        "pclass": n % 2 + 1,
        "name": f"Doe, {'Mrs' if n % 4 == 0 else 'Mr'}. Number {n}",
        "sex": "female" if n % 4 == 0 else "male",
        "age": 20.0 + n % 17,
        "sibsp": n % 3,
        "parch": n % 2,
        "ticket": f"T{n // 2}",
        "fare": 10.0 + n % 11,
        "cabin": "C1" if n % 7 == 0 else None,
        "embarked": "C" if n % 6 == 0 else "S",
    }
    assert changes.keys() <= record.keys()
    return tuple((record | changes).values())


def make_message(feed_id: int, record: tuple, day: int | None = 1) -> tuple:
    """Build a synthetic feed message recorded on the given day of January 2025."""
    recorded_at = None if day is None else datetime(2025, 1, day, tzinfo=UTC)
    return feed_id, recorded_at, datetime(2025, 2, 1, tzinfo=UTC), *record


def values(df: DataFrame, column: str | Column | None = None) -> list:
    """Collect the values of a column, defaulting to the first column."""
    return [row[0] for row in (df if column is None else df.select(column)).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_rows(output_dir) -> list[list]:
    """Read the header and records from a directory of CSV part files without Spark."""
    parts = []
    for part in sorted(Path(output_dir).glob("*.csv")):
        with part.open(encoding="utf-8", newline="") as handle:
            parts.append(list(csv.reader(handle)))
    return [parts[0][0]] + [
        [*map(as_csv_cell, record)] for part in parts for record in part[1:]
    ]


def as_csv_cell(value):
    """Normalize a value for CSV comparison to a finite float or a string (empty for null)."""
    text = (
        ""
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )
    try:
        return float(text) if math.isfinite(float(text)) else text
    except ValueError:
        return text


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_glob).create_view(path.stem)
    return connection


def arrow_to_rows(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row!r} instead of {expected_row!r}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, column types and rows."""
    assert actual.column_names == expected.column_names
    assert _column_types(actual) == _column_types(
        expected
    ), f"{actual.schema} instead of {expected.schema}"
    assert_same_rows(arrow_to_rows(actual), arrow_to_rows(expected))


def _column_types(table: pa.Table) -> list:
    return [
        [dtype.value_type] if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right
