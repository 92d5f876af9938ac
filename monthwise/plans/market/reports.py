"""Price feed reports: file validation errors, ticker lookup coverage and return features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.functions.dates import month_start
from monthwise.operators.aggregates import keep_last, value_counts
from monthwise.operators.filters import keep_values
from monthwise.operators.joins import keep_matching, merge_panels
from monthwise.operators.labels import flag_duplicate_names, read_lookup
from monthwise.operators.windows import with_lag
from monthwise.plans.market.monthly import (
    TICKER,
    dated_quotes,
    month_fault,
    ticker_months,
)
from monthwise.sources.tables import load_table

# Ticker of the market index used as the benchmark for the other tickers.
BENCHMARK = "^QZ9X"


def find_price_file_errors(quotes_df: DataFrame) -> DataFrame:
    """Return ``bad_date`` and ``repeated`` errors per file, ticker and day, with row and distinct price counts.

    Invalid months are identified first, so that only their quotes are shuffled at row level.
    """
    join_keys = [*TICKER, "month_start"]
    invalid_months_df = materialize(
        ticker_months(quotes_df).filter(month_fault().isNotNull()).select(*join_keys)
    )
    candidates_df = keep_matching(
        dated_quotes(quotes_df).withColumn("month_start", month_start("quote_date")),
        invalid_months_df,
        join_keys,
    )
    daily_df = candidates_df.groupBy(
        *TICKER, F.expr("left(quote_time, 10)").alias("day_text")
    ).agg(
        F.expr(
            "CASE WHEN count(quote_date) = 0 THEN 'bad_date' WHEN count(*) > 1 THEN 'repeated' END AS fault"
        ),
        F.expr("count(*) AS n_rows"),
        F.expr("count(DISTINCT struct(open_price, close_price)) AS n_versions"),
    )
    return daily_df.filter("fault IS NOT NULL")


def compute_daily_returns(quotes_df: DataFrame) -> DataFrame:
    """Compute ``day_return``, each ticker's log return since its previous close, deduplicating across files.

    Each day uses the highest close from the latest batch that has a valid close for that day.
    """
    valid_df = dated_quotes(quotes_df).filter(
        "quote_date IS NOT NULL AND close_price > 0 AND close_price < double('inf')"
    )
    candidates_df = valid_df.select("ticker", "quote_date", "batch", "close_price")
    closes_df = keep_last(
        candidates_df, ["ticker", "quote_date"], ["batch", "close_price"]
    )
    lagged_df = with_lag(
        closes_df, ["ticker"], ["quote_date"], {"previous": "close_price"}, split=False
    )
    return lagged_df.filter("previous IS NOT NULL").selectExpr(
        "ticker", "quote_date", "ln(close_price / previous) day_return"
    )


def compute_return_features(
    quotes_df: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Aggregate daily returns per ticker and month into log return, volatility and beta against the benchmark."""
    returns_df = compute_daily_returns(quotes_df)
    # One row per calendar day, so the broadcast size is bounded.
    benchmark_df = F.broadcast(
        keep_values(returns_df, "ticker", [benchmark]).selectExpr(
            "quote_date", "day_return AS market"
        )
    )
    return (
        returns_df.join(benchmark_df, "quote_date", "left")
        .groupBy("ticker", month_start("quote_date").alias("month_start"))
        .agg(
            F.expr("count(*) AS n_returns"),
            F.expr("sum(day_return) AS log_return"),
            F.expr("stddev_samp(day_return) AS volatility"),
            F.expr(
                "IF(count(market) >= 3 AND min(market) < max(market), regr_slope(day_return, market), NULL) AS beta"
            ),
        )
    )


def compute_lookup_coverage(quotes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each ticker in the feed or lookup with its quote and entry counts, name and duplicate-name flag."""
    quote_counts_df = value_counts(quotes_df, "ticker").withColumnRenamed(
        "n_rows", "n_quotes"
    )
    lookup_df = read_lookup(labels_df, "price").withColumnRenamed(
        "series_code", "ticker"
    )
    tickers_df = merge_panels(
        quote_counts_df, lookup_df, ["ticker"], check_skew=False
    ).fillna(0)
    named_df = tickers_df.selectExpr(
        "ticker",
        "n_quotes",
        "n_entries",
        "coalesce(series_label, ticker) AS series_name",
    )
    return flag_duplicate_names(named_df, [], "series_name")


def price_file_faults(spark: SparkSession, tables: str) -> DataFrame:
    """Report the duplicate keys and unparseable dates that cause price files to fail validation."""
    return find_price_file_errors(load_table(spark, tables, "price_quotes"))


def market_return_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each ticker's monthly return, volatility and beta against the benchmark."""
    return compute_return_features(load_table(spark, tables, "price_quotes"))


def lookup_coverage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Audit the ticker lookup against the feed for unmapped, unused and duplicate codes and name collisions."""
    return compute_lookup_coverage(
        load_table(spark, tables, "price_quotes"),
        load_table(spark, tables, "series_labels"),
    )
