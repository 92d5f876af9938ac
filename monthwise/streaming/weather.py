"""Streaming weather aggregations, updated incrementally as snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthwise.execution import materialize
from monthwise.functions.dates import calendar_months_between
from monthwise.operators.aggregates import expr_per_column
from monthwise.operators.columns import nullify_nans
from monthwise.operators.filters import keep_values, require_values
from monthwise.operators.reshape import explode_measures
from monthwise.plans.weather.extract import REFRESH_MONTHS
from monthwise.plans.weather.monthly import INDICATORS, STATION_MONTH_KEY, reports
from monthwise.sources.keyed_table import KeyedTable
from monthwise.sources.tables import load_table
from monthwise.storage import create_output_folder
from monthwise.streaming.runner import StreamJob, upsert_into

_VERSION_KEY = (*STATION_MONTH_KEY, "batch")
_QUARTER_KEY = ("batch", "region_name", "quarter_start")
_PARTIAL_AGG_TYPES = {
    f"{prefix}_{name}": dtype
    for name in INDICATORS
    for prefix, dtype in (("sum", "double"), ("n", "bigint"))
}


def _merge_partial_aggregates(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*_VERSION_KEY).agg(
        F.expr("max(epoch) AS epoch"),
        *expr_per_column("sum({0})", list(_PARTIAL_AGG_TYPES)),
    )


class NationalWeatherStream(StreamJob):
    """Maintain national monthly statistics using the latest batch for each station and month.

    An aggregation cannot retract a minimum, so each micro-batch stores partial sums and counts per
    station, month and batch. It then reads the affected year partitions and recomputes the affected months.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        partial_agg_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in _PARTIAL_AGG_TYPES.items()
        )
        schema = f"station_id string, obs_month date, batch date, epoch bigint, {partial_agg_ddl}"
        self.tallies = KeyedTable(
            spark,
            f"{folder}/tallies",
            schema,
            _merge_partial_aggregates,
            partition="year(obs_month)",
        )
        self.months = self.latest_rows(
            "months",
            ["obs_month", "indicator"],
            "obs_month date, indicator string, n_stations bigint, "
            "avg_amount double, min_amount double, max_amount double",
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        return nullify_nans(
            require_values(readings, STATION_MONTH_KEY), INDICATORS
        ).writeStream.foreachBatch(self._absorb)

    def _absorb(self, readings: DataFrame, epoch: int) -> None:
        partial_aggs = readings.groupBy(*_VERSION_KEY).agg(
            *expr_per_column("sum({0})", INDICATORS, "sum_"),
            *expr_per_column("count({0})", INDICATORS, "n_"),
        )
        self.tallies.upsert(partial_aggs.withColumn("epoch", F.lit(epoch)), epoch)
        affected_months = [
            row.obs_month for row in readings.select("obs_month").distinct().collect()
        ]
        stored_aggs = self.tallies.stored(
            {str(month.year) for month in affected_months}
        )

        latest_mean_exprs = [
            F.expr(f"max_by(try_divide(sum_{name}, n_{name}), batch) AS {name}")
            for name in INDICATORS
        ]
        versions = _merge_partial_aggregates(
            keep_values(stored_aggs, "obs_month", affected_months).repartition(
                *STATION_MONTH_KEY
            )
        )
        station_means = versions.groupBy(*STATION_MONTH_KEY).agg(*latest_mean_exprs)
        monthly_stats = station_means.groupBy("obs_month").agg(
            *expr_per_column(
                "struct(count({0}) AS n, avg({0}) AS mean, min({0}) AS low, max({0}) AS high)",
                INDICATORS,
            )
        )
        unpivot_expr = explode_measures(
            INDICATORS,
            n_stations="{0}.n",
            avg_amount="{0}.mean",
            min_amount="{0}.low",
            max_amount="{0}.high",
        )
        self.months.upsert(
            monthly_stats.select(
                "obs_month", F.lit(epoch).alias("epoch"), unpivot_expr
            ),
            epoch,
        )

    def result(self) -> DataFrame:
        # A row with no stations is a tombstone for an earlier row whose values were retracted.
        return self.months.read().filter("n_stations > 0").drop("epoch")


def _merge_quarterly_aggregates(parts: DataFrame) -> DataFrame:
    sum_exprs = expr_per_column(
        "sum({0})", ["n_readings", "sum_tavg", "n_tavg", "sum_prcp", "n_prcp"]
    )
    return parts.groupBy(*_QUARTER_KEY).agg(
        *sum_exprs,
        *expr_per_column("min({0})", ["min_tmin"]),
        *expr_per_column("max({0})", ["max_tmax"]),
    )


class RegionalQuarterlyStream(StreamJob):
    """Aggregate weather by batch, region and calendar quarter. A reading counts once in each of its station's regions.

    Each micro-batch stores partial sums, counts, minima and maxima. A streaming aggregation would disable
    adaptive query execution, which the upstream join needs to handle skewed station keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, stations: DataFrame, regions: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        station_regions = require_values(
            stations.join(regions, "state_code"), ["station_id", "region_name"]
        )
        # Materialize the lookup so that it is not recomputed per micro-batch and the planner knows its size.
        self.station_regions = materialize(
            station_regions.select("station_id", "region_name").distinct()
        )
        schema = (
            "batch date, region_name string, quarter_start date, n_readings bigint, sum_tavg double, n_tavg bigint, "
            "sum_prcp double, n_prcp bigint, min_tmin double, max_tmax double"
        )
        self.quarters = KeyedTable(
            spark, f"{folder}/quarters", schema, _merge_quarterly_aggregates
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        return nullify_nans(
            require_values(readings, STATION_MONTH_KEY), INDICATORS
        ).writeStream.foreachBatch(self._absorb)

    def _absorb(self, readings: DataFrame, epoch: int) -> None:
        partial_aggs = (
            readings.join(self.station_regions, "station_id")
            .withColumn("quarter_start", F.trunc("obs_month", "quarter"))
            .groupBy(*_QUARTER_KEY)
            .agg(
                F.expr("count(*) AS n_readings"),
                *expr_per_column("sum({0})", ["tavg", "prcp"], "sum_"),
                *expr_per_column("count({0})", ["tavg", "prcp"], "n_"),
                F.expr("min(tmin) AS min_tmin"),
                F.expr("max(tmax) AS max_tmax"),
            )
        )
        self.quarters.upsert(partial_aggs, epoch)

    def result(self) -> DataFrame:
        return self.quarters.read().selectExpr(
            *_QUARTER_KEY,
            "n_readings",
            "try_divide(sum_tavg, n_tavg) AS avg_tavg",
            "min_tmin",
            "max_tmax",
            "try_divide(sum_prcp, n_prcp) AS avg_prcp",
        )


class InactiveStationsStream(StreamJob):
    """Detect listed stations that have never reported or have no report within the refresh window.

    Inactivity is measured against the latest month reported by any station, so alerts do not depend on arrival time.
    """

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame) -> None:
        super().__init__(spark, folder)
        self.listed = (
            require_values(stations, ["station_id"]).select("station_id").distinct()
        )
        self.last_reports = self.latest_rows(
            "last-reports", ["station_id"], "station_id string, last_month date"
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        latest_reports = (
            reports(readings)
            .groupBy("station_id")
            .agg(F.expr("max(obs_month) AS last_month"))
        )
        return upsert_into(latest_reports, self.last_reports)

    def result(self) -> DataFrame:
        latest_month = self.last_reports.stored().agg(F.max("last_month")).scalar()
        stations = self.listed.join(
            self.last_reports.read().drop("epoch"), "station_id", "left"
        )
        inactivity = stations.withColumn(
            "months_silent", calendar_months_between(latest_month, "last_month")
        )
        return inactivity.filter(
            f"last_month IS NULL OR months_silent > {REFRESH_MONTHS}"
        )


def stream_weather_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all snapshots and return national monthly weather statistics."""
    job = NationalWeatherStream(spark, create_output_folder(spark, "stream"))
    return job.backfill(load_table(spark, tables_dir, "weather_readings"))


def stream_region_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all readings and return weather statistics per region and calendar quarter."""
    stations = load_table(spark, tables_dir, "weather_stations")
    regions = load_table(spark, tables_dir, "state_regions")
    job = RegionalQuarterlyStream(
        spark, create_output_folder(spark, "stream"), stations, regions
    )
    return job.backfill(load_table(spark, tables_dir, "weather_readings"))


def stream_silent_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all readings and return the listed stations that are inactive."""
    job = InactiveStationsStream(
        spark,
        create_output_folder(spark, "stream"),
        load_table(spark, tables_dir, "weather_stations"),
    )
    return job.backfill(load_table(spark, tables_dir, "weather_readings"))
