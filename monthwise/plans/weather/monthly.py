"""Weather job: enrich readings with region and state, and compute national monthly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.execution import materialize, run_concurrently
from monthwise.operators.aggregates import (
    cross_section_stats,
    expr_per_column,
    group_stats,
)
from monthwise.operators.columns import list_extra_columns, nullify_nans
from monthwise.operators.filters import require_values
from monthwise.operators.joins import build_dimension, enrich_skew_aware
from monthwise.operators.reshape import explode_measures
from monthwise.plans.incremental import BATCH_COLUMNS, Batches, BatchJob, RawInput
from monthwise.sources.file_store import CLEANED, TRANSFORMED
from monthwise.sources.lake import Lake, Layer
from monthwise.sources.tables import SCHEMAS, load_table
from monthwise.sources.typed_csv import CsvSchema

# Mean, minimum and maximum temperature, precipitation, wind speed, pressure and sunshine minutes.
INDICATORS = ("tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun")

# Maps the provider's headers to column names.
RAW_HEADERS = {"stationID": "station_id", "time": "obs_month"}

STATION_MONTH_KEY = ("station_id", "obs_month")

INDICATOR_COLUMNS = ", ".join(f"{name} double" for name in INDICATORS)
_STATISTIC_COLUMNS = ", ".join(
    f"{stat}_{name} double" for stat in ("avg", "min", "max") for name in INDICATORS
)


def reports(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a station, a month and at least one indicator that is neither null nor NaN."""
    has_measurement = " OR ".join(
        f"nanvl({name}, NULL) IS NOT NULL" for name in INDICATORS
    )
    return require_values(readings, STATION_MONTH_KEY).filter(has_measurement)


def build_station_locations(stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each listed station's distinct ``(region_name, state_name)`` pairs; both are null for an unknown state.

    The result is materialized so that the planner knows how small it is before shuffling any readings.
    """
    station_states = require_values(stations, ["station_id"]).select(
        "station_id", "state_code"
    )
    return materialize(
        build_dimension(
            station_states,
            regions.select("state_code", "region_name", "state_name"),
            ["state_code"],
        )
    )


def clean_readings(
    readings: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Replace NaN with null and left join station locations, producing one row per reading and location."""
    normalized = nullify_nans(
        readings.select(
            "batch", *STATION_MONTH_KEY, *INDICATORS, *list_extra_columns(readings)
        ),
        INDICATORS,
    )
    return enrich_skew_aware(
        normalized, build_station_locations(stations, regions), ["station_id"]
    )


def aggregate_national_monthly(readings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum of the station means per batch and month.

    Uses raw rather than cleaned readings so that a station listed in two states is not double-counted.
    """
    return cross_section_stats(
        nullify_nans(readings, INDICATORS),
        ["batch", "obs_month"],
        "station_id",
        INDICATORS,
    )


def aggregate_regional_monthly(
    readings: DataFrame, stations: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the mean, minimum and maximum of the cleaned readings per batch, region and month."""
    return group_stats(
        clean_readings(readings, stations, regions),
        ["batch", "region_name", "obs_month"],
        INDICATORS,
    )


def aggregate_station_indicators(readings: DataFrame) -> DataFrame:
    """Compute the reading count and mean per batch, station, month and measured indicator."""
    keys = ["batch", *STATION_MONTH_KEY]
    aggregated = (
        require_values(nullify_nans(readings, INDICATORS), STATION_MONTH_KEY)
        .groupBy(*keys)
        .agg(
            *expr_per_column("count({0})", INDICATORS, "n_"),
            *expr_per_column("sum({0})", INDICATORS, "sum_"),
        )
    )
    unpivot_expr = explode_measures(
        INDICATORS, n_readings="n_{0}", amount="try_divide(sum_{0}, n_{0})"
    )
    return aggregated.select(*keys, unpivot_expr).filter("n_readings > 0")


class WeatherJob(BatchJob):
    """Transform each raw weather batch into the cleaned station table and the national monthly statistics.

    Extra input columns are preserved as strings in the cleaned layer.
    """

    name = "weather_monthly"
    feed = "weather"
    time_column = "obs_month"
    inputs = (
        RawInput(
            "weather_readings",
            CsvSchema(SCHEMAS["weather_readings"], RAW_HEADERS, keep_further=True),
        ),
    )
    cleaned = Layer(
        "weather_cleaned",
        f"{CLEANED}/weather",
        f"batch date, station_id string, obs_month date, {INDICATOR_COLUMNS}, region_name string, state_name string, "
        + BATCH_COLUMNS,
        further_type="string",
        unordered=True,
    )
    transformed = Layer(
        "weather_transformed",
        f"{TRANSFORMED}/weather",
        f"batch date, obs_month date, {_STATISTIC_COLUMNS}, {BATCH_COLUMNS}",
    )
    layers = (cleaned, transformed)

    def publish(self, lake: Lake, batches: Batches, readings: DataFrame) -> None:
        stations = lake.input_table("weather_stations")
        regions = lake.input_table("state_regions")
        national_stats = batches.label(
            aggregate_national_monthly(readings)
        ).sortWithinPartitions("delivery", "obs_month")
        run_concurrently(
            lake.spark,
            lambda: lake.write(
                self.cleaned, batches.label(clean_readings(readings, stations, regions))
            ),
            lambda: lake.write(self.transformed, national_stats),
        )


def _load_weather_tables(spark: SparkSession, tables: str) -> list[DataFrame]:
    return [
        load_table(spark, tables, name)
        for name in ("weather_readings", "weather_stations", "state_regions")
    ]


def weather_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Run the weather job and return the national monthly mean, minimum and maximum of seven indicators."""
    return WeatherJob().run_afresh(spark, tables)


def weather_cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Return all weather readings enriched with region and state."""
    return clean_readings(*_load_weather_tables(spark, tables))


def weather_region_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean, minimum and maximum of each indicator per batch, region and month."""
    return aggregate_regional_monthly(*_load_weather_tables(spark, tables))


def weather_station_indicators(spark: SparkSession, tables: str) -> DataFrame:
    """Return the readings in long format, with duplicates averaged."""
    return aggregate_station_indicators(load_table(spark, tables, "weather_readings"))


def weather_station_places(spark: SparkSession, tables: str) -> DataFrame:
    """Return the regions and states under which each station's readings are published."""
    return build_station_locations(*_load_weather_tables(spark, tables)[1:])
