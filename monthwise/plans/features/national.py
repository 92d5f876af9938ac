"""Build national monthly features across feeds and rank search categories as leading indicators of web traffic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.aggregates import (
    average_duplicate_readings,
    expr_per_column,
    top_per_group,
)
from monthwise.operators.columns import nullify_nans
from monthwise.operators.filters import keep_values
from monthwise.operators.reshape import sort_panel
from monthwise.plans.epidemic.monthly import national_months
from monthwise.plans.epidemic.panel import load_epidemic_tables, build_state_day_panel
from monthwise.plans.market.monthly import accepted_months
from monthwise.plans.market.reports import BENCHMARK
from monthwise.plans.search.monthly import distinct_weeks, monthly_interest
from monthwise.plans.weather.monthly import STATION_MONTH_KEY
from monthwise.plans.web.monthly import latest_total_traffic, site_months
from monthwise.sources.lake import Lake, Layer
from monthwise.sources.tables import load_table

MONTHLY_FEATURES = Layer(
    "monthly_features",
    "features/monthly",
    "month_start date, avg_tavg double, avg_prcp double, total_cases bigint, total_vaccinations_per_hundred double, "
    "total_traffic double, interest_web bigint, benchmark_midpoint double",
    "parquet",
    partition_by=(),
)

MAX_LEAD_MONTHS = 3
MIN_CORRELATION_PAIRS = 12


def _aggregate_monthly_weather(readings: DataFrame) -> DataFrame:
    measures = ["tavg", "prcp"]
    batch_readings = average_duplicate_readings(
        nullify_nans(readings, measures), [*STATION_MONTH_KEY, "batch"], measures
    )
    latest_readings = batch_readings.groupBy(*STATION_MONTH_KEY).agg(
        *expr_per_column("max_by({0}, batch)", measures)
    )
    return latest_readings.groupBy(F.col("obs_month").alias("month_start")).agg(
        *expr_per_column("avg({0})", measures, "avg_")
    )


def _get_monthly_benchmark(prices: DataFrame, benchmark: str) -> DataFrame:
    benchmark_prices = keep_values(prices, "ticker", [benchmark]).filter(
        "midpoint IS NOT NULL"
    )
    latest_prices = top_per_group(
        benchmark_prices, ["month_start"], [F.desc("batch"), "file_name"], 1
    )
    return latest_prices.selectExpr("month_start", "midpoint AS benchmark_midpoint")


def build_national_features(
    readings: DataFrame,
    epidemic: DataFrame,
    web: DataFrame,
    search: DataFrame,
    prices: DataFrame,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Build one feature row per month from raw weather ``readings`` and the monthly outputs of four jobs.

    Restated months use the latest batch. Months missing from a feed are left null, not imputed.
    """
    feeds = [
        _aggregate_monthly_weather(readings),
        epidemic.groupBy("month_start").agg(
            *expr_per_column(
                "max_by({0}, batch)", ["total_cases", "total_vaccinations_per_hundred"]
            )
        ),
        latest_total_traffic(web),
        search.groupBy("month_start").agg(F.expr("sum(interest_web) AS interest_web")),
        _get_monthly_benchmark(prices, benchmark),
    ]
    return reduce(lambda joined, feed: joined.join(feed, "month_start", "full"), feeds)


def write_monthly_features(lake: Lake, features: DataFrame) -> DataFrame:
    """Write the output of :func:`build_national_features` sorted by month, then register and return the table."""
    lake.write(MONTHLY_FEATURES, sort_panel(features, ["month_start"]))
    lake.register(MONTHLY_FEATURES)
    return lake.table(MONTHLY_FEATURES)


def rank_leading_categories(
    search: DataFrame, web: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` categories per lead time by absolute correlation of monthly interest with later traffic.

    Correlations are compared to nine decimal places, with ties broken by category.
    """
    targets = (
        latest_total_traffic(web)
        .filter("total_traffic IS NOT NULL")
        .withColumn("lead_months", F.expr(f"explode(sequence(0, {MAX_LEAD_MONTHS}))"))
        .withColumn("month_start", F.expr("add_months(month_start, -lead_months)"))
    )
    # The targets have only a few rows per calendar month, so they are safe to broadcast.
    grouped = search.join(F.broadcast(targets), "month_start").groupBy(
        "lead_months", "category"
    )
    correlations = grouped.agg(
        F.expr("count(*) AS n_months"),
        F.expr(
            "min(interest_web) < max(interest_web) AND min(total_traffic) < max(total_traffic) AS both_vary"
        ),
        F.expr(
            "try_divide(covar_pop(interest_web, total_traffic), stddev_pop(interest_web) * stddev_pop(total_traffic))"
        ).alias("correlation"),
    ).filter(f"both_vary AND n_months >= {MIN_CORRELATION_PAIRS}")
    ranked = top_per_group(
        correlations,
        ["lead_months"],
        [F.expr("round(abs(correlation), 9)").desc(), "category"],
        top_n,
    )
    return ranked.select(
        "lead_months", "rank_no", "category", "n_months", "correlation"
    )


def monthly_feature_table(spark: SparkSession, tables: str) -> DataFrame:
    """Join the feeds' monthly outputs into one feature table keyed by month."""
    features = build_national_features(
        load_table(spark, tables, "weather_readings"),
        national_months(build_state_day_panel(*load_epidemic_tables(spark, tables))),
        site_months(load_table(spark, tables, "web_reports")),
        monthly_interest(distinct_weeks(load_table(spark, tables, "search_interest"))),
        accepted_months(load_table(spark, tables, "price_quotes")),
    )
    return write_monthly_features(Lake.scratch(spark, tables), features)


def leading_indicator_screen(spark: SparkSession, tables: str) -> DataFrame:
    """Return the search categories most correlated with total web traffic zero to three months later."""
    search = monthly_interest(
        distinct_weeks(load_table(spark, tables, "search_interest"))
    )
    return rank_leading_categories(
        search, site_months(load_table(spark, tables, "web_reports"))
    )
