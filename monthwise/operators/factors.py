"""Factor extraction and gap imputation for a sheet's series, based on the covariance between its dates.

The covariance matrix is dates by dates, so its size does not depend on the number of series. It is a sum
over series, computed as partial sums per block. Inputs are as in :mod:`monthwise.operators.series_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.operators.joins import enrich
from monthwise.operators.kernels import (
    impute_conditional_mean,
    build_gap_models,
    leading_component,
    to_square_matrix,
    unit_rows,
)
from monthwise.settings import TILE_SERIES


def _group_into_blocks(series: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Collect series into one ``members`` array per block. Line ids are unique, so a block's id range bounds its size."""
    block = F.expr(f"line_id div {TILE_SERIES.get(series.sparkSession)}").alias("block")
    return series.groupBy(*group_keys, block).agg(
        F.expr("first(dates) AS dates"),
        F.expr("collect_list(struct(series_code, amounts)) AS members"),
    )


def compute_gram_matrix(series: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each sheet's ``dates``, its number of non-constant series (``n_series``), and ``gram``, the
    flattened sum of their outer products after standardization. The series must be complete and finite.
    """

    @F.pandas_udf("array<double>")
    def compute_block_gram(blocks: pd.Series) -> pd.Series:
        return blocks.map(unit_rows).map(
            lambda unit_vectors: (unit_vectors.T @ unit_vectors).ravel()
        )

    blocks = _group_into_blocks(
        series.where("array_min(amounts) < array_max(amounts)"), group_keys
    )
    partial_sums = blocks.select(
        *group_keys,
        "dates",
        F.size("members").alias("n"),
        compute_block_gram("members.amounts").alias("gram"),
    )
    entries = partial_sums.selectExpr(
        *group_keys, "n", "posexplode(arrays_zip(gram, dates))"
    ).groupBy(*group_keys, "pos")
    totals = entries.agg(
        F.expr("sum(col.gram) AS total"),
        F.expr("max(col.dates) AS day"),
        F.expr("sum(n) AS n"),
    )
    return totals.groupBy(*group_keys).agg(
        F.expr("sort_array(collect_list(day)) AS dates"),
        F.expr("max(n) AS n_series"),
        F.expr("sort_array(collect_list(struct(pos, total))).total AS gram"),
    )


def compute_leading_factor(series: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute the first principal component of each sheet with at least two non-constant series.
    Returns its unit-length ``scores`` over ``dates`` and the explained variance ratio, ``explained_share``.
    """

    @F.pandas_udf("scores array<double>, explained_share double")
    def compute_component(grams: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [leading_component(to_square_matrix(gram)) for gram in grams],
            columns=["scores", "explained_share"],
        )

    sheets = compute_gram_matrix(series, group_keys).where("n_series >= 2")
    return sheets.withColumn("component", compute_component("gram")).select(
        *group_keys, "dates", "component.*"
    )


def estimate_gaps(
    series: DataFrame, complete_series: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the series that have gaps, with ``estimates`` and ``errors`` arrays populated at the missing positions.

    Each series is modeled as a Gaussian with its own level and scale, and a covariance partly derived from
    the sheet's ``complete_series``. A gap is imputed as its conditional mean given the series' observed amounts.
    """

    @F.pandas_udf("estimates array<array<double>>, errors array<array<double>>")
    def impute_blocks(blocks: pd.Series, grams: pd.Series) -> pd.DataFrame:
        results = []
        for block, gram in zip(blocks, grams, strict=True):
            gram_matrix = (
                np.zeros((len(block[0]),) * 2)
                if gram is None
                else to_square_matrix(gram)
            )
            models = build_gap_models(gram_matrix)
            imputed = [
                impute_conditional_mean(amounts.astype(float), *models)
                for amounts in block
            ]
            results.append([list(column) for column in zip(*imputed, strict=True)])
        return pd.DataFrame(results, columns=["estimates", "errors"])

    blocks = _group_into_blocks(
        series.where("exists(amounts, amount -> amount IS NULL)"), group_keys
    )
    with_gram = enrich(
        blocks,
        compute_gram_matrix(complete_series, group_keys).select(*group_keys, "gram"),
        group_keys,
    )
    return with_gram.withColumn(
        "filled", impute_blocks("members.amounts", "gram")
    ).selectExpr(
        *group_keys,
        "dates",
        """inline(arrays_zip(members.series_code, members.amounts, filled.estimates, filled.errors))
            AS (series_code, amounts, estimates, errors)""",
    )
