"""Approximate weather statistics from fixed-size sketches, which avoid sorting or retaining every station ID."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.dates import month_start
from monthwise.operators.aggregates import average_duplicate_readings, expr_per_column
from monthwise.operators.columns import nullify_non_finite
from monthwise.operators.filters import require_values
from monthwise.operators.reshape import explode_measures
from monthwise.plans.weather.monthly import INDICATORS, STATION_MONTH_KEY
from monthwise.sources.lake import Lake, Layer
from monthwise.sources.tables import load_table

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# 2 ** 14 registers: about 8 KB per sketch, with a standard error under 1 percent.
SKETCH_BITS = 14

STATION_SUMMARIES = Layer(
    "station_summaries",
    "summaries/stations",
    "batch date, month_start date, n_readings bigint, stations binary",
    "parquet",
    partition_by=("batch",),
)


def estimate_station_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles across stations per batch, month and indicator."""
    group_keys = ["batch", "obs_month"]
    station_means = average_duplicate_readings(
        nullify_non_finite(readings, INDICATORS),
        [*group_keys, "station_id"],
        INDICATORS,
    )
    quantiles = station_means.groupBy(*group_keys).agg(
        *expr_per_column("count({0})", INDICATORS, "n_"),
        *expr_per_column(
            f"percentile_approx({{0}}, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})",
            INDICATORS,
        ),
    )
    unpivot_expr = explode_measures(
        INDICATORS, n_stations="n_{0}", p05="{0}[0]", p50="{0}[1]", p95="{0}[2]"
    )
    return quantiles.select(*group_keys, unpivot_expr).filter("n_stations > 0")


def summarize_stations(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of station IDs per batch and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    return (
        require_values(readings, STATION_MONTH_KEY)
        .groupBy("batch", month_start("obs_month").alias("month_start"))
        .agg(
            F.expr("count(*) AS n_readings"),
            F.hll_sketch_agg(F.xxhash64("station_id"), SKETCH_BITS).alias("stations"),
        )
    )


def estimate_active_stations(summaries: DataFrame) -> DataFrame:
    """Roll up the summaries into reading counts and approximate distinct station counts by month, year and ``all``."""
    period_labels = "explode(array(date_format(month_start, 'yyyy-MM'), date_format(month_start, 'yyyy'), 'all'))"
    return (
        summaries.withColumn("period_label", F.expr(period_labels))
        .groupBy("period_label")
        .agg(
            F.expr("sum(n_readings) AS n_readings"),
            F.expr("hll_sketch_estimate(hll_union_agg(stations)) AS n_stations"),
        )
    )


def find_frequent_stations(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all stations with at least ``min_share`` of a batch's readings, and none below half that threshold.

    Builds a frequent-items sketch per batch in one pass, avoiding a shuffle by station. The count error is below
    ``min_share / 10`` of the batch size, and k is large enough for every station that could reach ``min_share / 2``.
    """
    top_k_expr = f"approx_top_k(station_id, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)}) AS candidates"
    valid_readings = require_values(readings, ["station_id"])
    batch_stats = valid_readings.groupBy("batch").agg(
        F.expr("count(*) AS batch_rows"), F.expr(top_k_expr)
    )
    return (
        batch_stats.selectExpr(
            "batch", "batch_rows", "inline(candidates) AS (station_id, n_readings)"
        )
        .filter(F.col("n_readings") >= F.col("batch_rows") * (0.75 * min_share))
        .select("batch", "station_id", "batch_rows", "n_readings")
    )


def weather_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Return approximate percentiles across stations, an outlier-robust complement to the monthly min and max."""
    return estimate_station_quantiles(load_table(spark, tables, "weather_readings"))


def active_stations_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Write a sketch per batch and month, then estimate distinct reporting stations from the stored sketches."""
    lake = Lake.scratch(spark, tables)
    lake.write(
        STATION_SUMMARIES, summarize_stations(lake.input_table("weather_readings"))
    )
    lake.register(STATION_SUMMARIES)
    return estimate_active_stations(lake.table(STATION_SUMMARIES))


def frequent_stations_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Find over-fetched stations, which account for roughly 1 percent or more of a batch's readings."""
    return find_frequent_stations(load_table(spark, tables, "weather_readings"))
