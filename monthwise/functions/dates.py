"""Date parsing and calendar functions.

The ``try_`` parsers return null for malformed input, so that a job can quarantine the row or file.
Their strict counterparts fail the query. None of them depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.text import ColumnOrName, as_column

_YEAR = r"((?!0000)\d{4})"
_ISO_DATE = rf"^{_YEAR}-\d\d?-\d\d?\z"
_MONTH_FIRST_DATE = rf"^(\d\d?)/(\d\d?)/{_YEAR}\z"
_QUARTER = rf"^{_YEAR}Q([1-4])\z"
_LEADING_DAY = rf"^{_YEAR}-\d\d-\d\d"


def try_iso_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date with a four-digit year; zero-padding is optional."""
    return F.regexp_extract(text, _ISO_DATE, 0).try_cast("date")


def try_quarter_end(text: ColumnOrName) -> Column:
    """Parse a quarter such as ``2010Q1`` to its end date. Year-month-day dates pass through."""
    year_start = F.regexp_extract(text, _QUARTER, 1).try_cast("date")
    quarter = F.regexp_extract(text, _QUARTER, 2).try_cast("int")
    return F.coalesce(
        try_iso_date(text), F.date_sub(F.add_months(year_start, quarter * 3), 1)
    )


def try_any_date(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse the text before the first space as year-month-day or month/day/year, else try ``formats`` in order."""
    date_part = F.substring_index(text, " ", 1)
    parsed = try_iso_date(F.regexp_replace(date_part, _MONTH_FIRST_DATE, "$3-$1-$2"))
    return F.coalesce(parsed, *[F.try_to_date(text, pattern) for pattern in formats])


def _require_parsed(parsed: Column, text: ColumnOrName) -> Column:
    parse_error = F.raise_error(F.concat(F.lit("unreadable date: "), text))
    return F.coalesce(parsed, F.when(as_column(text) != "", parse_error))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse like :func:`try_iso_date`, but fail the query on malformed, non-empty input."""
    return _require_parsed(try_iso_date(text), text)


def quarter_end(text: ColumnOrName) -> Column:
    """Parse like :func:`try_quarter_end`, but fail the query on malformed, non-empty input."""
    return _require_parsed(try_quarter_end(text), text)


def parse_any_date(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse like :func:`try_any_date`, but fail the query on malformed, non-empty input."""
    return _require_parsed(try_any_date(text, formats), text)


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the leading ``yyyy-MM-dd`` local date of ``timestamp``, or null. Time and UTC offset are ignored."""
    return F.regexp_extract(timestamp, _LEADING_DAY, 0).try_cast("date")


def extract_date_from_name(name: ColumnOrName) -> Column:
    """Return the first ``yyyy-MM-dd`` date in a name such as ``data2023-03-01_2``, or null if there is none."""
    return try_iso_date(F.regexp_extract(name, r"\d{4}-\d\d-\d\d", 0))


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def calendar_months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return F.months_between(month_start(end), month_start(start)).cast("int")


def month_range(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return an array of month start dates from the month of ``first`` to the month of ``last``, inclusive."""
    start = month_start(first)
    return F.transform(
        F.sequence(F.lit(0), calendar_months_between(last, first)),
        lambda offset: F.add_months(start, offset),
    )


def format_date(date: ColumnOrName) -> Column:
    """Format a date as a ``yyyy-MM-dd`` string."""
    return as_column(date).cast("date").cast("string")
