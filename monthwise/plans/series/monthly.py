"""Resample mixed-frequency series to monthly frequency and derive features from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.execution import estimate_shuffle_partitions
from monthwise.operators.aggregates import keep_last
from monthwise.operators.correlation import approx_correlated_pairs
from monthwise.operators.filters import filter_lookback_window
from monthwise.operators.series_rows import series_variance
from monthwise.operators.windows import fill_calendar
from monthwise.plans.series.cells import parse_file_cells
from monthwise.sources.file_store import CELL_WEIGHT, FileStore, open_store

SERIES_KEY = ("feed", "series_code")

# Series are compared by their monthly changes over the three years up to this month.
PROFILE_END = dt.date(2022, 12, 1)
PROFILE_MONTHS = 36

# A profile with a standard deviation below this is constant apart from rounding error.
FLAT_PROFILE_TOLERANCE = 1e-9


def resample_monthly(store: FileStore) -> DataFrame:
    """Take each series' earliest value per month, from the last file that has it, and forward-fill missing months."""
    min_tasks = store.text_tasks()
    values_df = (
        parse_file_cells(store.blocks(min_tasks=min_tasks))
        .filter("amount IS NOT NULL")
        .selectExpr(
            "*",
            "trunc(obs_date, 'month') AS month_start",
            "-day(obs_date) AS earliness",
        )
    )
    keys = [*SERIES_KEY, "month_start"]
    num_partitions = max(min_tasks, estimate_shuffle_partitions(values_df, CELL_WEIGHT))
    # Deduplication sorts each partition. Partition by month too, to avoid skew from frequently delivered series.
    deduped_df = keep_last(
        values_df.repartition(num_partitions, *keys),
        keys,
        ["earliness", "file_path", "row_no", "column_no"],
    )
    monthly_df = deduped_df.selectExpr(
        *SERIES_KEY, "month_start", "amount", "obs_date AS source_date"
    )
    return fill_calendar(
        monthly_df.repartition(num_partitions, *SERIES_KEY),
        SERIES_KEY,
        "month_start",
        "month",
    )


def compute_lag_features(monthly_df: DataFrame) -> DataFrame:
    """Compute lags, year-over-year growth and a z-score against the previous twelve months, without look-ahead.

    ``monthly_df`` must have one row for every month of each series, as returned by :func:`resample_monthly`.
    """
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_start")
    trailing_window = series_window.rowsBetween(-12, -1)
    is_valid_window = (F.count("amount").over(trailing_window) == 12) & (
        F.min("amount").over(trailing_window) < F.max("amount").over(trailing_window)
    )
    z_score = F.try_divide(
        F.col("amount") - F.avg("amount").over(trailing_window),
        F.stddev_samp("amount").over(trailing_window),
    )
    lags = {
        f"lag_{offset}": F.lag("amount", offset).over(series_window)
        for offset in (1, 3, 12)
    }
    growth_expr = "try_divide(amount - lag_12, abs(lag_12)) AS yearly_growth"
    return monthly_df.withColumns(
        {**lags, "trailing_z": F.when(is_valid_window, z_score)}
    ).selectExpr(*SERIES_KEY, "month_start", "amount", *lags, growth_expr, "trailing_z")


def build_change_profiles(
    monthly_df: DataFrame, end_date: dt.date, num_months: int
) -> DataFrame:
    """Return ``name`` and monthly changes (``amounts``) for series with ``num_months`` changes up to ``end_date``."""
    levels_df = (
        filter_lookback_window(monthly_df, "month_start", end_date, num_months)
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(month_start, amount))).amount AS levels"
            )
        )
        .filter(f"size(levels) = {num_months + 1}")
    )
    return levels_df.selectExpr(
        "concat(feed, ':', series_code) AS name",
        f"zip_with(slice(levels, 2, {num_months}), slice(levels, 1, {num_months}), (now, before) -> now - before) AS amounts",
    )


def find_near_duplicate_series(
    monthly_df: DataFrame,
    end_date: dt.date = PROFILE_END,
    num_months: int = PROFILE_MONTHS,
    threshold: float = 0.95,
) -> DataFrame:
    """Find pairs of series, named ``feed:code``, whose correlation reaches ``threshold``.

    Uses the ``num_months`` monthly changes up to ``end_date``, not levels, because any two trending series correlate.
    """
    profiles_df = build_change_profiles(monthly_df, end_date, num_months)
    return approx_correlated_pairs(
        profiles_df.filter(
            F.sqrt(series_variance("amounts")) >= FLAT_PROFILE_TOLERANCE
        ),
        "name",
        threshold,
    )


def mixed_frequency_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Resample daily, weekly, monthly and quarterly series to a common monthly calendar."""
    return resample_monthly(open_store(spark, tables))


def series_lag_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute lagged values, year-over-year growth and a trailing z-score for every monthly series."""
    return compute_lag_features(resample_monthly(open_store(spark, tables)))


def similar_series_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find near-duplicate series across all files and feeds, regardless of their names and units."""
    return find_near_duplicate_series(resample_monthly(open_store(spark, tables)))
