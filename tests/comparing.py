"""Helpers for comparing DataFrames with DuckDB query results and expected rows."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.sources.datasets import TABLES, table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC, with a view for each table in the dataset."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(table_path(data_dir, table))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timezone-aware timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against a dataset and return the rows as sorted tuples."""
    with connect_duckdb(data_dir) as connection:
        return collect_sorted_rows(connection.sql(sql).to_arrow_table())


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates. Float rel_tol is 1e-9."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {actual_row}, wanted {expected_row} ({len(actual_rows)}/{len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows of ``df`` match DuckDB's result for ``sql``."""
    actual = df.toArrow()
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _get_normalized_schema(actual) == _get_normalized_schema(
        expected
    ), f"{_get_normalized_schema(actual)} != {_get_normalized_schema(expected)}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _get_normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return (name, type) pairs with time zones and list element names stripped."""
    return [
        (field.name, re.sub(r", tz=.*|\w+: ", "", str(field.type)))
        for field in table.schema
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
