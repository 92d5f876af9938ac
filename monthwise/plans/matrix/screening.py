"""Variance-based feature selection for a sheet's series, after L2 normalisation per date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators.reshape import explode_series
from monthwise.operators.series_rows import l2_normalize, rank_series, series_variance
from monthwise.operators.skew import has_hot_key
from monthwise.operators.windows import quantile_bucket
from monthwise.plans.matrix.sheets import SERIES_KEY, SHEET_KEY, select_finite_series
from monthwise.sources.tables import load_table


def normalize_cells_by_date(df: DataFrame) -> DataFrame:
    """Divide each amount by the L2 norm of its sheet's amounts for that date, using only finite series."""
    return explode_series(
        l2_normalize(select_finite_series(df), SHEET_KEY),
        SERIES_KEY,
        date_norm="norms",
        scaled_amount="scaled",
    )


def rank_series_by_variance(df: DataFrame) -> DataFrame:
    """Rank each sheet's finite series by ``scaled_variance``, adding ``rank_no`` and ``bucket_no``."""
    normalized_df = l2_normalize(
        select_finite_series(df).filter("size(dates) >= 2"), SHEET_KEY
    )
    variance_df = normalized_df.withColumn(
        "scaled_variance", series_variance("scaled")
    ).drop("norms", "scaled")
    ranked_df = rank_series(
        variance_df, SHEET_KEY, "scaled_variance", split=has_hot_key(df, SHEET_KEY)
    )
    return ranked_df.withColumn("bucket_no", quantile_bucket("rank_no", "n_series"))


def select_top_variance_series(df: DataFrame, percent: int = 15) -> DataFrame:
    """Return the unscaled amounts for the top ``percent`` of each sheet's series by normalised variance."""
    return explode_series(
        rank_series_by_variance(df).filter(f"bucket_no < {percent}"),
        SERIES_KEY,
        amount="amounts",
    )


def matrix_unit_norm(spark: SparkSession, tables: str) -> DataFrame:
    """Normalise the amounts of complete series to unit L2 norm per sheet and date."""
    return normalize_cells_by_date(load_table(spark, tables, "matrix_rows"))


def series_variance_buckets(spark: SparkSession, tables: str) -> DataFrame:
    """Rank each sheet's complete series by normalised variance and assign them to 100 quantile buckets."""
    ranked_df = rank_series_by_variance(load_table(spark, tables, "matrix_rows"))
    return ranked_df.select(*SERIES_KEY, "scaled_variance", "rank_no", "bucket_no")


def top_variance_series(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 15 percent of each sheet's complete series by normalised variance."""
    return select_top_variance_series(load_table(spark, tables, "matrix_rows"))
