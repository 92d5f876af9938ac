"""The feed archive: a directory with one Parquet table per feed and per lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# ``batch`` is the delivery date. ``line_id`` and ``entry_id`` are unique and increase in file order.
SCHEMAS = {
    "weather_readings": (
        "station_id string, obs_month date, batch date, tavg double, tmin double, tmax double, prcp double, "
        "wspd double, pres double, tsun double"
    ),
    "weather_stations": "line_id bigint, station_id string, city string, state_code string",
    "state_regions": "state_code string, state_name string, region_name string",
    "case_reports": (
        "line_id bigint, batch date, country_region string, province_state string, report_date date, "
        "confirmed bigint, deaths bigint"
    ),
    "vaccine_reports": (
        "line_id bigint, batch date, country_region string, province_state string, report_date date, "
        "people_at_least_one_dose bigint, people_fully_vaccinated bigint"
    ),
    "risk_metrics": (
        "line_id bigint, country string, province_state string, risk_date date, population bigint, "
        "inverse_risk_metric double"
    ),
    "matrix_rows": (
        "line_id bigint, batch date, file_name string, mnemonic string, new_mnemonic string, short_label string, "
        "cells array<struct<heading string, amount double>>"
    ),
    "price_quotes": (
        "ticker string, quote_time string, batch date, file_name string, open_price double, close_price double"
    ),
    "lake_files": "file_path string, modified_at timestamp, body string",
    "series_labels": "entry_id bigint, feed string, series_code string, series_label string",
    "search_interest": (
        "category string, week_start_date date, batch date, row_index bigint, trends bigint, trends_web bigint, "
        "trends_video bigint"
    ),
    "web_reports": (
        "line_id bigint, batch date, file_name string, site string, time_period date, segment string, "
        "visits double, converted_visits double, conversion_rate double, channel string, channel_traffic string"
    ),
}


def get_table_path(archive_dir: str, name: str) -> str:
    """Return the path of an archive table, which may be a single file or a directory."""
    return f"{archive_dir}/{name}.parquet"


def load_table(spark: SparkSession, archive_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema, which avoids reading footers for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(archive_dir, name))
