"""Operators on sheets of series, stored as one row per series.

Each row has its sheet's ``scope`` columns, a ``series_code``, a ``line_id`` giving its position in
the sheet, and two parallel arrays: the sheet's sorted ``dates`` and the series' ``amounts``. The
arrays are bounded by the calendar length. Per-series operations are therefore row-level
expressions, and more series only means more rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import try_any_date
from monthwise.operators.aggregates import keep_first, top_per_group
from monthwise.operators.joins import drop_matching, enrich, enrich_required
from monthwise.operators.windows import number_rows


def infer_sheet_layouts(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Infer each sheet's calendar from rows whose ``cells`` are ``(heading, amount)`` pairs.

    Headings with no amount in any row are dropped, and the rest are parsed as dates. Returns one row per
    sheet and distinct list of ``headings``, usually one per sheet, with the ``dates`` and the
    ``positions`` of their first cells. ``reason`` is set if a heading cannot be parsed as a date.
    """
    periods = (
        df.select(*scope, F.inline("cells"))
        .filter("NOT isnan(amount) AND amount IS NOT NULL")
        .select(*scope, "heading")
        .distinct()
        .withColumn("day", try_any_date("heading"))
    )
    calendars = periods.groupBy(*scope).agg(
        F.expr(
            "collect_list(struct(day, heading)) FILTER (WHERE day IS NOT NULL) AS periods"
        ),
        F.expr("sort_array(collect_set(day)) AS dates"),
        F.expr(
            "'unreadable heading: ' || min(coalesce(heading, '')) FILTER (WHERE day IS NULL) AS reason"
        ),
    )
    distinct_headings = df.selectExpr(*scope, "cells.heading AS headings").distinct()
    return enrich_required(distinct_headings, calendars, scope).selectExpr(
        *scope,
        "headings",
        "dates",
        """transform(dates, day -> array_min(transform(
            filter(periods, period -> period.day = day),
            period -> nullif(int(array_position(headings, period.heading)), 0)))) AS positions""",
        "reason",
    )


def transpose_matrix(
    df: DataFrame, layouts: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Replace ``cells`` with ``dates`` and ``amounts``, converting NaN to null. Sheets with a ``reason`` are dropped."""
    with_headings = df.withColumn("headings", F.col("cells.heading"))
    return enrich_required(
        with_headings, layouts.filter("reason IS NULL"), [*scope, "headings"]
    ).selectExpr(
        *scope,
        "series_code",
        "line_id",
        "dates",
        "transform(positions, position -> nanvl(get(cells, position - 1).amount, NULL)) AS amounts",
    )


def dedupe_series(series: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Deduplicate each sheet's series by ``series_code``, keeping the first by ``line_id``."""
    return keep_first(series, [*scope, "series_code"], ["line_id"])


def drop_latest_period(series: DataFrame) -> DataFrame:
    """Drop each sheet's latest date, which suppliers only partially populate."""
    return series.withColumns(
        {
            name: F.expr(f"slice({name}, 1, size({name}) - 1)")
            for name in ("dates", "amounts")
        }
    )


def drop_incomplete_series(series: DataFrame, finite: bool = False) -> DataFrame:
    """Keep non-empty series that have an amount on every date. With ``finite``, non-finite values count as missing."""
    is_valid = (
        "coalesce(abs(amount) < double('inf'), false)"
        if finite
        else "amount IS NOT NULL"
    )
    return series.filter(f"size(amounts) > 0 AND forall(amounts, amount -> {is_valid})")


def skip_leading_series(
    series: DataFrame, scope: Sequence[str], count: int, condition: Column
) -> DataFrame:
    """Drop the first ``count`` series that match ``condition`` in each sheet."""
    leading = top_per_group(
        series.filter(condition).select(*scope, "line_id"), scope, ["line_id"], count
    )
    return drop_matching(series, leading, [*scope, "line_id"])


def profile_gaps(series: DataFrame) -> DataFrame:
    """Add ``n_infinite`` over all dates, and ``n_missing`` and ``first_missing`` over all but the latest."""
    missing_dates_sql = "filter(dates, (day, index) -> index < size(dates) - 1 AND amounts[index] IS NULL)"
    return series.withColumn("_gaps", F.expr(missing_dates_sql)).selectExpr(
        *series.columns,
        "bigint(size(_gaps)) AS n_missing",
        "bigint(size(filter(amounts, amount -> abs(amount) = double('inf')))) AS n_infinite",
        "get(_gaps, 0) AS first_missing",
    )


def l2_normalize(series: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Add the arrays ``norms`` (each date's L2 norm across the sheet's series) and ``scaled`` (amounts / norms).

    A date on which all amounts are 0 stays 0.
    """
    norms = (
        series.select(*scope, F.posexplode("amounts"))
        .groupBy(*scope, "pos")
        .agg(F.expr("sqrt(sum(col * col)) AS norm"))
        .groupBy(*scope)
        .agg(F.expr("sort_array(collect_list(struct(pos, norm))).norm AS norms"))
    )
    scaled = F.expr(
        "zip_with(amounts, norms, (amount, norm) -> IF(norm = 0, 0D, amount / norm))"
    )
    return enrich(series, norms, scope).withColumn("scaled", scaled)


def series_variance(values: str) -> Column:
    """Compute the sample variance of an array with Welford's algorithm, which gives exactly 0 for constant values."""
    return F.expr(f"""aggregate(
            {values},
            struct(0 AS n, 0D AS mean, 0D AS squares),
            (seen, x) -> struct(
                seen.n + 1 AS n,
                seen.mean + (x - seen.mean) / (seen.n + 1) AS mean,
                seen.squares + (x - seen.mean) * (x - seen.mean) * seen.n / (seen.n + 1) AS squares),
            seen -> try_divide(seen.squares, seen.n - 1))""")


def rank_series(
    series: DataFrame, scope: Sequence[str], score_col: str, split: bool | None = None
) -> DataFrame:
    """Add ``rank_no`` by descending ``score_col``, breaking ties by ``line_id``, and the sheet's ``n_series``."""
    return number_rows(
        series, scope, [F.desc(score_col), "line_id"], "rank_no", "n_series", split
    )
