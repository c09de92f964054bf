"""Helpers to compare results regardless of row order and to run the SQL statements in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from geoevents.plans.sql import load_statement
from geoevents.schemas import INPUT_TABLES


def run_named_sql(name: str, input_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table in INPUT_TABLES:
            path = Path(input_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(load_statement(name)).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared to about nine digits."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert_same_rows(to_tuples(actual), to_tuples(expected))


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_values, [
        round(value, 9) for value in row if isinstance(value, float)
    ]


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8)
    return one == other
