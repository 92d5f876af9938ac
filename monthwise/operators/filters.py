"""Row filters with explicit null handling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.text import as_column, quoted


def keep_values(df: DataFrame, column: str, values: Collection[object]) -> DataFrame:
    """Keep rows where ``column`` is in ``values``. Rows where it is null are dropped."""
    return df.filter(as_column(column).isin(*values))


def exclude_values(df: DataFrame, column: str, values: Collection[object]) -> DataFrame:
    """Drop rows where ``column`` is in ``values``. Unlike ``NOT IN``, this keeps rows where it is null."""
    value = as_column(column)
    return df.filter(value.isNull() | ~value.isin(*values))


def require_values(
    df: DataFrame, columns: Sequence[str], scope: Column | None = None
) -> DataFrame:
    """Drop rows with a null in any of ``columns``. If ``scope`` is given, only check rows where it is true."""
    all_non_null = F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns)
    )
    return df.filter(
        all_non_null if scope is None else all_non_null | ~scope.eqNullSafe(True)
    )


def filter_lookback_window(
    df: DataFrame, date_col: str, as_of: dt.date, months: int
) -> DataFrame:
    """Keep rows dated from ``months`` calendar months before ``as_of`` through ``as_of``, both bounds inclusive."""
    end_date = F.lit(as_of)
    return df.filter(
        as_column(date_col).between(F.add_months(end_date, -months), end_date)
    )
