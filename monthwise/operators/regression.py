"""Ordinary least squares per group, computed in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = "1e-12D"


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    features: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Regress ``target`` on a few ``features`` and an intercept for each group. Inputs must be non-null.

    Returns one row per group with ``n_rows``, ``target_mean``, ``target_variance``, ``intercept``, one
    ``slope_<feature>`` per feature, ``residual_variance`` and any ``extra_aggs``. The fit is null if
    there is no unique solution. Groups are reduced to their covariances before the shuffle, and the
    normal equations are solved by Gauss-Jordan elimination on those columns.
    """
    terms = [*features, target]
    target_index = len(features)
    upper_triangle = [
        (row, column) for column in range(target_index + 1) for row in range(column + 1)
    ]
    moments = df.groupBy(*keys).agg(
        *extra_aggs,
        F.expr("count(*) AS n_rows"),
        *[F.expr(f"avg({term}) AS mean_{index}") for index, term in enumerate(terms)],
        *[
            F.expr(f"covar_pop({terms[row]}, {terms[column]}) AS c_{row}_{column}")
            for row, column in upper_triangle
        ],
    )
    passthrough_columns = moments.columns[: len(keys) + len(extra_aggs) + 1]

    equations = moments.withColumns(
        {
            f"variance_{index}": F.col(f"c_{index}_{index}")
            for index in range(target_index + 1)
        }
    )
    for pivot in range(target_index):
        divisor = f"IF(c_{pivot}_{pivot} > {_COLLINEARITY_TOLERANCE} * variance_{pivot}, c_{pivot}_{pivot}, NULL)"
        updates = {}
        for row, column in upper_triangle:
            if column > pivot:
                ratio = f"c_{pivot}_{column} / {divisor}"
                reduced = f"c_{row}_{column} - c_{min(row, pivot)}_{max(row, pivot)} * {ratio}"
                updates[f"c_{row}_{column}"] = F.expr(
                    ratio if row == pivot else reduced
                )
        equations = equations.withColumns(updates)

    return equations.selectExpr(
        *passthrough_columns,
        f"mean_{target_index} AS target_mean",
        f"variance_{target_index} AS target_variance",
        f"mean_{target_index} - {' - '.join(f'c_{index}_{target_index} * mean_{index}' for index in range(target_index))} AS intercept",
        *[
            f"c_{index}_{target_index} AS slope_{feature}"
            for index, feature in enumerate(features)
        ],
        f"IF(c_{target_index}_{target_index} < 0, 0D, c_{target_index}_{target_index}) AS residual_variance",
    )


def fitted_value(features: Sequence[str]) -> Column:
    """Return the prediction for rows that have both the features and the output of :func:`fit_least_squares`."""
    return F.expr(
        " + ".join(
            ["intercept", *[f"slope_{feature} * {feature}" for feature in features]]
        )
    )
