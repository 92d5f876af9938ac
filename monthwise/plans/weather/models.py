"""Simple temperature models: per-station trend and seasonality, climate zone clustering, and imputation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.numbers import non_finite_to_null, nan_to_null
from monthwise.operators.clustering import kmeans
from monthwise.operators.columns import nullify_non_finite
from monthwise.operators.filters import require_values
from monthwise.operators.regression import fit_least_squares
from monthwise.plans.weather.history import filter_finite_temperatures
from monthwise.plans.weather.monthly import STATION_MONTH_KEY
from monthwise.sources.tables import load_table

# The trend's intercept is the fitted temperature in January of this year, excluding seasonality.
BASE_YEAR = 2018

# Minimum number of observed months, and of distinct calendar months, required for a fit.
MIN_TRAINING_MONTHS = 24
MIN_CALENDAR_MONTHS = 6

NUM_CLIMATE_ZONES = 6


def fit_seasonal_trends(readings: DataFrame) -> DataFrame:
    """Fit a linear trend and an annual sinusoid to the monthly mean temperatures of each station with enough data."""
    month_index = F.expr(
        f"(year(obs_month) - {BASE_YEAR}) * 12 + month(obs_month) - 1"
    ).alias("t")
    monthly_means = (
        filter_finite_temperatures(readings)
        .groupBy("station_id", month_index)
        .agg(F.expr("avg(tavg) AS tavg"))
    )
    features = monthly_means.selectExpr(
        "*",
        "t / 12 AS years",
        "sin(pi() * t / 6) AS sine",
        "cos(pi() * t / 6) AS cosine",
    )
    calendar_month_count = F.expr(
        "bit_count(bit_or(shiftleft(1, pmod(t, 12)))) AS n_seasons"
    )
    models = fit_least_squares(
        features,
        ["station_id"],
        "tavg",
        ["years", "sine", "cosine"],
        calendar_month_count,
    )
    return models.filter(
        f"n_rows >= {MIN_TRAINING_MONTHS} AND n_seasons >= {MIN_CALENDAR_MONTHS}"
    ).selectExpr(
        "station_id",
        "n_rows AS n_months",
        "intercept AS base_level",
        "slope_years AS trend_per_year",
        "hypot(slope_sine, slope_cosine) AS amplitude",
        "sqrt(residual_variance) AS rmse",
    )


def cluster_climate_zones(
    readings: DataFrame, num_zones: int = NUM_CLIMATE_ZONES
) -> DataFrame:
    """Cluster stations with k-means on their mean temperature per calendar month, skipping any that lack a month."""
    monthly_means_sql = ", ".join(
        f"avg(IF(season = {month}, tavg, NULL))" for month in range(1, 13)
    )
    profiles = (
        filter_finite_temperatures(readings)
        .withColumn("season", F.month("obs_month"))
        .groupBy("station_id")
        .agg(F.expr(f"array({monthly_means_sql}) AS profile"))
        .withColumn(
            "mean_tavg",
            F.expr("aggregate(profile, 0D, (total, mean) -> total + mean) / 12"),
        )
        .filter("mean_tavg IS NOT NULL")
    )
    clustered = kmeans(profiles, "station_id", "profile", "mean_tavg", num_zones)
    return clustered.selectExpr(
        "station_id", "mean_tavg", "cluster_no AS zone_no", "distance"
    )


def impute_mean_temperatures(readings: DataFrame) -> DataFrame:
    """Impute missing ``tavg`` with a global linear regression on ``tmin`` and ``tmax``, if it has a unique solution."""
    feature_columns = ["tmin", "tmax"]
    valid_readings = require_values(
        nullify_non_finite(readings, feature_columns), feature_columns
    )
    training = valid_readings.filter(non_finite_to_null("tavg").isNotNull())
    (model,) = fit_least_squares(training, [], "tavg", feature_columns).collect()
    prediction = (
        F.lit(model.intercept)
        + F.col("tmin") * model.slope_tmin
        + F.col("tmax") * model.slope_tmax
    )

    mse = model.residual_variance or 0.0
    if model.intercept is not None and mse < 1e-6 * model.target_variance:
        # For a near-perfect fit the covariance-based residual loses precision, so compute the MSE directly.
        ((mse,),) = training.agg(F.avg((F.col("tavg") - prediction) ** 2)).collect()

    return valid_readings.filter(
        nan_to_null("tavg").isNull() & prediction.isNotNull()
    ).select(
        "batch",
        *STATION_MONTH_KEY,
        *feature_columns,
        prediction.alias("estimated_tavg"),
        F.lit(math.sqrt(mse)).alias("train_rmse"),
    )


def station_seasonal_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return each station's temperature trend and annual seasonality."""
    return fit_seasonal_trends(load_table(spark, tables, "weather_readings"))


def station_climate_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster stations into six climate zones by their annual temperature profiles."""
    return cluster_climate_zones(load_table(spark, tables, "weather_readings"))


def weather_gap_model(spark: SparkSession, tables: str) -> DataFrame:
    """Impute the mean temperature for readings that have only a minimum and a maximum."""
    return impute_mean_temperatures(load_table(spark, tables, "weather_readings"))
