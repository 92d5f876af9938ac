"""Null-aware numeric parsing and arithmetic.

Feeds encode missing numbers as NaN as often as null. In Spark, NaN propagates through a mean and
sorts above every other value, so it must be converted to null before aggregation.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.text import ColumnOrName, as_column

# _SHORT_DECIMAL is a fast path for common values and cannot overflow; _DECIMAL handles the general case.
_SHORT_DECIMAL = r"^-?\d{1,99}+\.?+\d{0,99}+\z"
_DECIMAL = r"^[ \t]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*+\z"
_INFINITY = r"^[ \t]*+[+-]?(?i:inf|infinity)[ \t]*+\z"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, preserving infinities."""
    return F.nanvl(value, F.lit(None))


def non_finite_to_null(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(value)
    return F.when(F.abs(value) < float("inf"), value)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``1d`` and ``NaN``."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_SHORT_DECIMAL), number).when(
        text.rlike(_DECIMAL), non_finite_to_null(number)
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal number or infinity, or return null."""
    text = as_column(text)
    return F.when(
        text.rlike(f"{_SHORT_DECIMAL}|{_DECIMAL}|{_INFINITY}"), text.try_cast("double")
    )


def decode_censored(text: ColumnOrName, replacements: Mapping[str, float]) -> Column:
    """Parse like :func:`parse_decimal`, mapping a provider's censored-value tokens to their ``replacements``."""
    text = as_column(text)
    return F.coalesce(
        *[F.when(text == token, float(value)) for token, value in replacements.items()],
        parse_decimal(text),
    )


def zero_filled_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return ``left - right``, treating nulls as 0. The result is never null and may be negative."""
    return F.zeroifnull(left) - F.zeroifnull(right)


def percent_of(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value`` as a percentage of ``base``, or null if the base is 0."""
    return F.try_divide(value, base) * 100


def row_non_null_count(*columns: ColumnOrName) -> Column:
    """Count the non-null values across columns in each row."""
    return reduce(operator.add, [F.isnotnull(column).cast("int") for column in columns])


def row_mean(*columns: ColumnOrName) -> Column:
    """Return the row-wise mean, ignoring nulls, or null if all values are null."""
    return F.try_divide(
        reduce(operator.add, [F.zeroifnull(column) for column in columns]),
        row_non_null_count(*columns),
    )


def row_min_max(*columns: ColumnOrName) -> tuple[Column, Column]:
    """Return the row-wise minimum and maximum of two or more columns, ignoring nulls."""
    return F.least(*columns), F.greatest(*columns)
