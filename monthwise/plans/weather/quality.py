"""Data quality checks for the weather feed: station coverage, outages and row-level consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.dates import month_start, calendar_months_between
from monthwise.functions.numbers import row_non_null_count, row_min_max, row_mean
from monthwise.operators.aggregates import expr_per_column
from monthwise.operators.columns import nullify_nans, select_or_null
from monthwise.operators.filters import require_values
from monthwise.operators.joins import merge_panels
from monthwise.operators.windows import with_lag
from monthwise.plans.weather.monthly import (
    INDICATOR_COLUMNS,
    INDICATORS,
    STATION_MONTH_KEY,
    reports,
)
from monthwise.sources.tables import load_table

TEMPERATURE_COLUMNS = ("tavg", "tmin", "tmax")


def compute_row_temperature_stats(readings: DataFrame) -> DataFrame:
    """Compute the count, mean, minimum and maximum of the non-missing temperatures in each row."""
    row_min, row_max = row_min_max(*TEMPERATURE_COLUMNS)
    return nullify_nans(readings, TEMPERATURE_COLUMNS).select(
        "batch",
        *STATION_MONTH_KEY,
        row_non_null_count(*TEMPERATURE_COLUMNS).alias("n_values"),
        row_mean(*TEMPERATURE_COLUMNS).alias("row_mean"),
        row_min.alias("row_min"),
        row_max.alias("row_max"),
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find gaps of one or more months between consecutive reports from each station."""
    reported_months = (
        reports(readings)
        .select("station_id", month_start("obs_month").alias("resumed"))
        .distinct()
    )
    gaps = with_lag(
        reported_months,
        ["station_id"],
        ["resumed"],
        {"stopped": "resumed"},
        split=False,
    )
    return gaps.select(
        "station_id",
        F.add_months("stopped", 1).alias("first_month"),
        F.add_months("resumed", -1).alias("last_month"),
        (calendar_months_between("resumed", "stopped") - 1).alias("n_months"),
    ).filter("n_months > 0")


def coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each station's readings and listings, and classify it as ``covered``, ``unlisted`` or ``silent``."""

    def aggregate_by_station(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return (
            require_values(df, ["station_id"])
            .groupBy("station_id")
            .agg(*map(F.expr, agg_exprs))
        )

    reading_counts = aggregate_by_station(
        readings, "count(*) AS n_readings", "count(DISTINCT obs_month) AS n_months"
    )
    listing_counts = aggregate_by_station(
        stations, "count(*) AS n_listings", "count(DISTINCT state_code) AS n_states"
    )
    status = F.expr(
        "CASE WHEN n_listings = 0 THEN 'unlisted' WHEN n_readings = 0 THEN 'silent' ELSE 'covered' END"
    )
    return (
        merge_panels(reading_counts, listing_counts, ["station_id"], check_skew=False)
        .fillna(0)
        .withColumn("coverage", status)
    )


def count_indicator_values(readings: DataFrame) -> DataFrame:
    """Return ``n_rows`` and each indicator's non-null count per batch. Missing columns have a count of 0."""
    aligned = select_or_null(readings, f"batch date, {INDICATOR_COLUMNS}")
    return aligned.groupBy("batch").agg(
        F.expr("count(*) AS n_rows"), *expr_per_column("count({0})", INDICATORS, "n_")
    )


def reading_row_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the row-wise mean, minimum and maximum of the temperature columns."""
    return compute_row_temperature_stats(load_table(spark, tables, "weather_readings"))


def station_outages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the month ranges in which a station reported no data."""
    return find_outages(load_table(spark, tables, "weather_readings"))


def station_coverage_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count readings and listings per station to identify unlisted, non-reporting and over-fetched stations."""
    return coverage(
        load_table(spark, tables, "weather_readings"),
        load_table(spark, tables, "weather_stations"),
    )
