"""Reconcile overlapping weather snapshots into current values, revisions and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from monthwise.operators.aggregates import (
    aggregate_high_cardinality,
    average_duplicate_readings,
    expr_per_column,
)
from monthwise.operators.columns import nullify_nans, nullify_non_finite
from monthwise.operators.filters import require_values
from monthwise.operators.reshape import explode_measures
from monthwise.operators.windows import with_lag
from monthwise.plans.weather.monthly import (
    INDICATOR_COLUMNS,
    INDICATORS,
    STATION_MONTH_KEY,
)
from monthwise.sources.keyed_table import KeyedTable
from monthwise.sources.tables import load_table
from monthwise.storage import create_output_folder

# Differences within this tolerance are treated as floating-point error caused by summation order.
REVISION_TOLERANCE = 1e-6


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    batch_aggs = [
        F.expr("max(batch) AS batch"),
        F.expr("min(first_batch) AS first_batch"),
    ]
    latest_value_aggs = expr_per_column("max_by({0}, batch)", INDICATORS)
    # Each station-month has at most one row per upsert, so there are no hot keys.
    return aggregate_high_cardinality(
        versions, STATION_MONTH_KEY, *batch_aggs, *latest_value_aggs, check_skew=False
    )


def get_current_readings_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table with one row per station-month, taken from the latest batch that contains that key."""
    schema = f"station_id string, obs_month date, batch date, first_batch date, {INDICATOR_COLUMNS}"
    return KeyedTable(spark, path, schema, _get_latest_versions)


def merge_snapshots(target_table: KeyedTable, readings: DataFrame) -> None:
    """Upsert the readings batch by batch. A newer batch overwrites the entire row, even with nulls.

    The cost of an upsert depends only on its own row count. Merging is idempotent and independent of batch order.
    """
    versions = average_duplicate_readings(
        nullify_nans(readings, INDICATORS), [*STATION_MONTH_KEY, "batch"], INDICATORS
    )
    target_table.upsert_batches(versions.withColumn("first_batch", F.col("batch")))


def find_revisions(readings: DataFrame) -> DataFrame:
    """Return the values ``supplied``, ``withdrawn`` or ``changed`` since each station-month's previous batch."""
    versions = average_duplicate_readings(
        nullify_non_finite(readings, INDICATORS),
        [*STATION_MONTH_KEY, "batch"],
        INDICATORS,
    )
    lag_columns = {
        "previous_batch": "batch",
        **{f"old_{name}": name for name in INDICATORS},
    }
    # After deduplication each station-month has at most one row per delivery date, so there are no hot keys.
    lagged = with_lag(
        versions, STATION_MONTH_KEY, ["batch"], lag_columns, split=False
    ).filter("previous_batch IS NOT NULL")
    unpivot_expr = explode_measures(INDICATORS, old_amount="old_{0}", new_amount="{0}")
    change_kind = f"""CASE
        WHEN old_amount IS NULL AND new_amount IS NOT NULL THEN 'supplied'
        WHEN new_amount IS NULL AND old_amount IS NOT NULL THEN 'withdrawn'
        WHEN abs(new_amount - old_amount) > {REVISION_TOLERANCE} THEN 'changed'
    END AS change_kind"""
    return (
        lagged.select(*STATION_MONTH_KEY, "batch", "previous_batch", unpivot_expr)
        .selectExpr(
            *STATION_MONTH_KEY,
            "indicator",
            "batch",
            "previous_batch",
            "old_amount",
            "new_amount",
            change_kind,
        )
        .filter("change_kind IS NOT NULL")
    )


def filter_finite_temperatures(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a station, a month and a finite ``tavg``."""
    return require_values(
        nullify_non_finite(readings, ["tavg"]), [*STATION_MONTH_KEY, "tavg"]
    )


def compute_temperature_anomalies(readings: DataFrame) -> DataFrame:
    """Return the latest temperature per station-month and its deviation from the station's calendar-month mean."""
    versions = average_duplicate_readings(
        filter_finite_temperatures(readings), [*STATION_MONTH_KEY, "batch"], ["tavg"]
    )
    # Each station has few rows after deduplication, so the aggregation and the window can share one shuffle by station.
    latest = (
        versions.repartition("station_id")
        .groupBy(*STATION_MONTH_KEY)
        .agg(F.expr("max_by(tavg, batch) AS tavg"))
    )
    month_window = Window.partitionBy("station_id", F.month("obs_month"))
    normals = latest.withColumns(
        {
            "n_normal": F.count("*").over(month_window),
            "normal_tavg": F.avg("tavg").over(month_window),
        }
    )
    return normals.withColumn("anomaly", F.expr("tavg - normal_tavg"))


def weather_latest_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge all weather snapshots into a persisted table with one row per station-month."""
    target_table = get_current_readings_table(
        spark, create_output_folder(spark, "current")
    )
    merge_snapshots(target_table, load_table(spark, tables, "weather_readings"))
    return target_table.read()


def weather_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the station values that a later snapshot changed, supplied or withdrew."""
    return find_revisions(load_table(spark, tables, "weather_readings"))


def weather_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's monthly temperature anomalies relative to its climate normals."""
    return compute_temperature_anomalies(load_table(spark, tables, "weather_readings"))
