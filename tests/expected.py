"""Helpers for comparing results against DuckDB queries over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from meterhouse.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.5f}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _column_types(table: pa.Table) -> dict[str, str]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list<{format_type(dtype.value_type)}>"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return {column.name: format_type(column.type) for column in table.schema}


def assert_matches_sql(result: pa.Table, sql: str, data_dir) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    expected = run_sql(sql, data_dir)
    assert result.column_names == expected.column_names, expected.column_names
    type_mismatches = _column_types(result).items() ^ _column_types(expected).items()
    assert not type_mismatches, sorted(type_mismatches)
    assert len(result) == len(
        expected
    ), f"{len(result)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(result), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
