"""Helpers for comparing results with DuckDB and with each other, ignoring row order."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starweigh.sources.tables import SCHEMAS

TOLERANCE = 1e-8

Rows = DataFrame | pa.Table | Iterable[Sequence]


def run_sql(
    statement: str, data_dir: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run a statement in DuckDB against the tables in ``data_dir`` and any named Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS if data_dir else ():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: Rows) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps normalized to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted((tuple(map(_normalize_value, row)) for row in result), key=_sort_key)


def assert_same_rows(
    actual: Rows, expected: Rows, tolerance: float = TOLERANCE
) -> None:
    """Assert that the rows match in any order, including duplicates, with a tolerance for floats."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        rows_match = all(
            _close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement: str, data_dir: str
) -> None:
    """Assert that ``actual`` has the same columns and rows as the statement's result in DuckDB."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = run_sql(statement, data_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(None if isinstance(value, float) else value) for value in row]
    rounded_floats = [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
