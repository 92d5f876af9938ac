"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the archive's Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, including the final adaptive plan once ``df`` has been collected."""
    # Avoid ``explain``: it prints to stdout, which is shared across threads.
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    assert "Physical Plan" in plan
    return plan


def to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _sort_key(row: Sequence) -> tuple:
    """Sort by exact values first, so that floating-point error does not misalign rows."""
    floats = [value for value in row if isinstance(value, float)]
    exact_values = [
        "" if value is None or isinstance(value, float | list) else str(value)
        for value in row
    ]
    return (
        exact_values,
        [value is None for value in row],
        [f"{round(value, 7) + 0.0:.6g}" for value in floats],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = sorted(
        to_rows(actual if isinstance(actual, pa.Table) else actual.toArrow()),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if pair[0] != pair[1] and not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, first (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, tables_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(tables_dir, query)

    def get_column_types(table: pa.Table) -> list[tuple[str, int]]:
        return [(field.name, field.type.id) for field in table.schema]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"columns are {actual.schema} instead of {expected.schema}"
    assert_rows(actual, to_rows(expected))
