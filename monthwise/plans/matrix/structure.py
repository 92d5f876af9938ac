"""Correlation analysis of a sheet's series: redundant features, first principal component and imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.operators.correlation import (
    find_correlated_pairs,
    find_correlation_leaders,
)
from monthwise.operators.factors import estimate_gaps, compute_leading_factor
from monthwise.operators.joins import enrich
from monthwise.operators.reshape import explode_series
from monthwise.operators.series_rows import drop_incomplete_series
from monthwise.plans.matrix.sheets import (
    SERIES_KEY,
    SHEET_KEY,
    select_finite_series,
    extract_sheet_series,
)
from monthwise.sources.tables import load_table

# Two series with at least this absolute correlation are redundant as model features.
REDUNDANCY_THRESHOLD = 0.95

# With only two dates, all series are perfectly correlated.
_MIN_DATES_FILTER = "size(dates) >= 3"


def redundant_pairs(
    df: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return pairs of finite series within a sheet whose absolute correlation is at least ``threshold``."""
    return find_correlated_pairs(
        select_finite_series(df).filter(_MIN_DATES_FILTER),
        SHEET_KEY,
        "series_code",
        threshold,
    )


def group_correlated_series(
    df: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Label each finite series with the first series and size of its connected component of correlated pairs."""
    series_df = materialize(select_finite_series(df))
    leaders_df = find_correlation_leaders(
        series_df.filter(_MIN_DATES_FILTER), SHEET_KEY, "line_id", threshold
    )
    members_df = enrich(
        series_df.selectExpr(*SERIES_KEY, "line_id AS node"),
        leaders_df,
        [*SHEET_KEY, "node"],
    )
    members_df = members_df.withColumn("leader", F.coalesce("leader", "node"))
    groups_df = members_df.groupBy(*SHEET_KEY, "leader").agg(
        F.expr("min_by(series_code, node) AS leader_code"),
        F.expr("count(*) AS group_size"),
    )
    return enrich(members_df, groups_df, [*SHEET_KEY, "leader"]).select(
        *SERIES_KEY, "leader_code", "group_size"
    )


def compute_first_principal_component(df: DataFrame) -> DataFrame:
    """Compute first principal component scores and explained variance ratio for each sheet's standardised series."""
    factors_df = compute_leading_factor(
        select_finite_series(df).filter(_MIN_DATES_FILTER), SHEET_KEY
    )
    scores_df = explode_series(
        factors_df, [*SHEET_KEY, "explained_share"], factor_score="scores"
    )
    return scores_df.select(
        *SHEET_KEY, "period_date", "factor_score", "explained_share"
    )


def impute_missing_cells(df: DataFrame) -> DataFrame:
    """Return all cells of each sheet, including the latest date, with missing values imputed.

    Observed amounts are unchanged. Imputed cells have ``is_estimated`` set and a ``standard_error``.
    Values remain missing only in series with no finite amounts.
    """
    series_df = materialize(extract_sheet_series(df))
    complete_df = drop_incomplete_series(series_df).selectExpr(
        *SERIES_KEY, "dates", "amounts", "array() estimates", "array() errors"
    )
    imputed_df = estimate_gaps(
        series_df, drop_incomplete_series(series_df, finite=True), SHEET_KEY
    )
    cells_df = explode_series(
        imputed_df.unionByName(complete_df),
        SERIES_KEY,
        given="amounts",
        estimate="estimates",
        error="errors",
    )
    return cells_df.selectExpr(
        *SERIES_KEY,
        "period_date",
        "coalesce(given, nanvl(estimate, NULL)) AS amount",
        "given IS NULL AND nanvl(estimate, NULL) IS NOT NULL AS is_estimated",
        "IF(given IS NULL, nanvl(error, NULL), NULL) AS standard_error",
    )


def series_correlated_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return highly correlated pairs of complete series within each sheet."""
    return redundant_pairs(load_table(spark, tables, "matrix_rows"))


def series_redundancy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group each sheet's highly correlated series into connected components, with one representative per group."""
    return group_correlated_series(load_table(spark, tables, "matrix_rows"))


def series_leading_factor(spark: SparkSession, tables: str) -> DataFrame:
    """Reduce each sheet's complete series to their first principal component over time."""
    return compute_first_principal_component(load_table(spark, tables, "matrix_rows"))


def matrix_gap_completion(spark: SparkSession, tables: str) -> DataFrame:
    """Impute each sheet's missing values from related series, including those in the partial latest period."""
    return impute_missing_cells(load_table(spark, tables, "matrix_rows"))
