"""Extract the listed stations' readings from the provider's archive into dated raw snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators.columns import nullify_nans
from monthwise.operators.filters import filter_lookback_window
from monthwise.plans.weather.monthly import INDICATORS, STATION_MONTH_KEY, WeatherJob
from monthwise.sources.lake import Lake
from monthwise.sources.tables import load_table
from monthwise.sources.typed_csv import list_batches, read_csv, write_snapshot
from monthwise.storage import create_output_folder

INITIAL_LOAD_MONTHS = 60

# The provider revises recent months, so each refresh re-extracts them.
REFRESH_MONTHS = 3

# Run dates for the named queries: an initial load and a refresh.
FIRST_RUN = dt.date(2023, 3, 1)
SECOND_RUN = dt.date(2023, 5, 31)


def extract_observations(
    archive: DataFrame, stations: DataFrame, as_of: dt.date, lookback_months: int
) -> DataFrame:
    """Return the listed stations' readings for the ``lookback_months`` up to ``as_of``, ignoring duplicate listings."""
    recent = filter_lookback_window(
        archive.select(*STATION_MONTH_KEY, *INDICATORS),
        "obs_month",
        as_of,
        lookback_months,
    )
    return nullify_nans(recent.join(stations, "station_id", "left_semi"), INDICATORS)


def land_extract(
    archive: DataFrame,
    stations: DataFrame,
    landing_path: str,
    as_of: dt.date,
    lookback_months: int | None = None,
) -> None:
    """Write the ``as_of`` snapshot: by default five years of data if the landing zone is empty, otherwise three months.

    A rerun overwrites that date's snapshot. To rerun an initial load in full, pass ``lookback_months`` explicitly.
    """
    if lookback_months is None:
        lookback_months = (
            REFRESH_MONTHS
            if list_batches(archive.sparkSession, landing_path)
            else INITIAL_LOAD_MONTHS
        )
    write_snapshot(
        extract_observations(archive, stations, as_of, lookback_months),
        landing_path,
        as_of,
    )


def extract_and_transform(
    lake: Lake, as_of: dt.date, lookback_months: int | None = None
) -> None:
    """Write a snapshot to the lake's raw folder, then run the weather job incrementally."""
    job = WeatherJob()
    if lake.is_delivered(job.feed):
        raise ValueError(
            f"{lake.input_root} holds weather deliveries of its own, so there is nothing to extract"
        )
    archive = lake.input_table("weather_readings")
    stations = lake.input_table("weather_stations")
    land_extract(archive, stations, lake.raw_folder(job.feed), as_of, lookback_months)
    job.run(lake, land=False)


def weather_extract(
    spark: SparkSession,
    tables: str,
    run_dates: Sequence[dt.date] = (FIRST_RUN, SECOND_RUN, SECOND_RUN),
) -> DataFrame:
    """Extract a snapshot for each run date into an empty landing zone, and return all landed rows."""
    landing_path = create_output_folder(spark, "landing")
    archive = load_table(spark, tables, "weather_readings")
    stations = load_table(spark, tables, "weather_stations")
    for as_of in run_dates:
        land_extract(archive, stations, landing_path, as_of)
    return read_csv(spark, landing_path, WeatherJob.inputs[0].schema).selectExpr(
        "batch AS as_of", *STATION_MONTH_KEY, *INDICATORS
    )


def weather_extract_to_monthly(
    spark: SparkSession,
    tables: str,
    run_dates: Sequence[dt.date] = (FIRST_RUN, SECOND_RUN),
) -> DataFrame:
    """Extract and transform as of each run date, and return each snapshot's national monthly statistics."""
    lake = Lake.scratch(spark, tables)
    for as_of in run_dates:
        extract_and_transform(lake, as_of)
    return WeatherJob().result(lake).withColumnRenamed("batch", "as_of")
