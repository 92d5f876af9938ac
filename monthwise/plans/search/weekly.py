"""Weekly search interest: deduplication, monthly proration, smoothing and forecasting."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.aggregates import expr_per_column
from monthwise.operators.columns import rename_columns
from monthwise.operators.filters import require_values
from monthwise.operators.joins import enrich_required
from monthwise.operators.regression import fitted_value, fit_least_squares
from monthwise.operators.smoothing import holt_smoothing
from monthwise.plans.search.monthly import SCORES, WEEK
from monthwise.sources.tables import load_table

LEVEL_WEIGHT = 0.3
TREND_WEIGHT = 0.1

# Weeks on or after this date are forecast from earlier weeks, which must provide two years of training data.
FORECAST_START = dt.date(2023, 1, 1)
MIN_TRAINING_WEEKS = 104


def reconcile_weekly_scores(
    extracts_df: DataFrame, score_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by category and week, taking each score's maximum from the latest extract containing that week."""
    versions_df = (
        require_values(extracts_df, WEEK)
        .groupBy(*WEEK, "batch")
        .agg(*expr_per_column("max({0})", score_cols))
    )
    # Each category is small after deduplication, so later per-category steps can reuse this shuffle.
    return (
        versions_df.repartition("category")
        .groupBy(*WEEK)
        .agg(*expr_per_column("max_by({0}, batch)", score_cols))
    )


def get_weekly_interest(extracts_df: DataFrame) -> DataFrame:
    """Return deduplicated web search ``interest`` for the weeks that have a value."""
    return reconcile_weekly_scores(
        require_values(extracts_df, ["trends"]), ["trends"]
    ).withColumnRenamed("trends", "interest")


def prorate_weeks_to_months(extracts_df: DataFrame) -> DataFrame:
    """Aggregate interest by category and month, allocating one seventh of a week's scores to each day."""
    weekly_df = rename_columns(
        reconcile_weekly_scores(extracts_df, list(SCORES)), SCORES
    )
    days_in_first_month = (
        "least(7, datediff(last_day(week_start_date), week_start_date) + 1)"
    )
    split_weeks_df = weekly_df.selectExpr(
        "*",
        f"""stack(2,
            trunc(week_start_date, 'month'), {days_in_first_month},
            date_add(last_day(week_start_date), 1), 7 - {days_in_first_month}) AS (month_start, days)""",
    )
    prorated_sums = expr_per_column(
        "coalesce(sum(double({0}) * days) / 7, 0)", list(SCORES.values())
    )
    return (
        split_weeks_df.filter("days > 0")
        .groupBy("category", "month_start")
        .agg(F.expr("sum(days) AS n_days"), *prorated_sums)
    )


def forecast_weekly_interest(
    extracts_df: DataFrame, start_date: dt.date = FORECAST_START
) -> DataFrame:
    """Return the actual ``interest``, training mean and ``forecast`` for each week from ``start_date`` onward.

    Each category's model is a linear trend plus annual and semiannual Fourier terms, fitted only on earlier weeks.
    """
    years = F.datediff("week_start_date", F.lit(start_date)) / 365.25
    fourier_terms = {
        f"{func}_{harmonic}": F.expr(f"{func}({2 * harmonic} * pi() * years)")
        for harmonic in (1, 2)
        for func in ("sin", "cos")
    }
    feature_cols = ["years", *fourier_terms]
    weekly_df = (
        get_weekly_interest(extracts_df)
        .withColumn("years", years)
        .withColumns(fourier_terms)
    )
    is_training = F.col("week_start_date") < start_date

    models_df = fit_least_squares(
        weekly_df.filter(is_training), ["category"], "interest", feature_cols
    )
    scoring_df = enrich_required(
        weekly_df.filter(~is_training),
        models_df.filter(f"n_rows >= {MIN_TRAINING_WEEKS}"),
        ["category"],
    )
    # Round off floating-point differences caused by summation order, so the forecast is deterministic.
    forecast = F.round(F.coalesce(fitted_value(feature_cols), "target_mean"), 6)
    clamped_forecast = F.greatest(F.lit(0.0), F.least(F.lit(100.0), forecast))
    return scoring_df.select(
        *WEEK,
        "interest",
        F.col("target_mean").alias("baseline"),
        clamped_forecast.alias("forecast"),
    )


def search_interest_prorated(spark: SparkSession, tables: str) -> DataFrame:
    """Prorate deduplicated search interest across the months that each week overlaps."""
    return prorate_weeks_to_months(load_table(spark, tables, "search_interest"))


def search_interest_smoothed(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the level and trend of each category's weekly search interest with Holt smoothing."""
    weekly_df = get_weekly_interest(load_table(spark, tables, "search_interest"))
    return holt_smoothing(
        weekly_df,
        ["category"],
        "week_start_date",
        "interest",
        LEVEL_WEIGHT,
        TREND_WEIGHT,
    )


def search_interest_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each category's weekly interest for 2023 from its seasonality in earlier years."""
    return forecast_weekly_interest(load_table(spark, tables, "search_interest"))
