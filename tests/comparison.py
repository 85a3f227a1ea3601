"""Helpers for comparing query results as multisets of rows, ignoring row order."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spinledger.schemas import TABLE_SCHEMAS


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(file_pattern)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, an Arrow table or any iterable of rows to a deterministically sorted list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    normalized_rows = [
        tuple(_normalize_timezone(value) for value in row) for row in rows
    ]
    return sorted(
        normalized_rows,
        key=lambda row: repr(
            [f"{value:.6e}" if isinstance(value, float) else value for value in row]
        ),
    )


def find_first_difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first mismatch between two results, or return None. Floats are compared with a tolerance."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} are not {expected.column_names}"
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for left, right in zip(actual_rows, expected_rows):
        if left != right and not all(map(_is_close, left, right)):
            return f"{len(actual_rows)} rows against {len(expected_rows)}; {left} is not {right}"
    return (
        None
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows are not {len(expected_rows)}"
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    assert (
        find_first_difference(actual_df.toArrow(), run_duckdb_query(sql, data_dir))
        is None
    )


def _normalize_timezone(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _is_close(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else left == right
    )
