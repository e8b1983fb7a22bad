"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def open_database(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with one view per snapshot table."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that ``df`` and the query result have the same columns and rows, ignoring row order."""
    actual = df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == [_approx_if_float(value) for value in expected_row]


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [_strip_timezone(value) for value in row.values()] for row in table.to_pylist()
    ]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _strip_timezone(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12)
        if isinstance(value, float) and math.isfinite(value)
        else value
    )
