"""Helpers for comparing results with each other or with a DuckDB query, and for inspecting Spark query plans."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from moodlake.schemas import INPUT_TABLES
from moodlake.sources.tables import table_path

Table = DataFrame | pa.Table


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for spec in INPUT_TABLES:
            path = Path(table_path(data_dir, spec))
            if path.exists() and spec.name in query:
                connection.sql(
                    f"CREATE TABLE {spec.name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(query).to_arrow_table()


def _as_arrow(table: Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_sorted_rows(table: Table) -> list[tuple]:
    """Collect rows in a deterministic order, nulls first. Converting through Arrow keeps timestamps in UTC on any machine."""
    table = _as_arrow(table)

    def sort_key(row: tuple) -> tuple:
        exact_keys = [
            (value is not None, value)
            for value, field in zip(row, table.schema)
            if field.type != pa.float64()
        ]
        return exact_keys, [
            f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Table, expected: Table) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: Table, query: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the query result, ignoring row order."""
    actual_table = _as_arrow(actual)
    expected_table = run_sql(query, data_dir)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected_table)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual_table, expected_table)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
