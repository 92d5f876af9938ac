"""Recursive smoothing, which cannot be expressed with a window frame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Appending to an array copies it, so states are accumulated in blocks of this size to keep the cost linear.
_BLOCK_SIZE = 64


def holt_smoothing(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    alpha: float,
    beta: float,
) -> DataFrame:
    """Compute Holt's ``smooth_level`` and ``smooth_trend``, initialized with each group's first value and zero trend.

    ``alpha`` is the smoothing factor for the level, and ``beta`` for the trend. ``df`` must have one
    non-null value per group and date, so a group is bounded by the calendar length.
    """

    def build_next_state_sql(state: str) -> str:
        forecast = f"({state}.smooth_level + {state}.smooth_trend)"
        correction = f"{alpha}D * (point.value - {forecast})"
        level = f"{forecast} + {correction}"
        trend = f"{state}.smooth_trend + {beta}D * {correction}"
        return f"struct({level} AS smooth_level, {trend} AS smooth_trend)"

    last_state = "element_at(states, -1)"
    histories = df.groupBy(*keys).agg(
        F.expr(
            f"sort_array(collect_list(struct({date_col} AS day, {value_col} AS value))) AS points"
        )
    )
    with_blocks = histories.selectExpr(
        *keys,
        f"transform(sequence(1, size(points), {_BLOCK_SIZE}), first -> slice(points, first, {_BLOCK_SIZE})) AS runs",
        "struct(double(points[0].value) AS smooth_level, 0D AS smooth_trend) AS origin",
    )
    initial_states = f"""aggregate(slice(runs, 1, size(runs) - 1), array(origin), (states, run) ->
        concat(states, array(aggregate(run, {last_state}, (state, point) -> {build_next_state_sql("state")}))))"""
    blocks = with_blocks.selectExpr(
        *keys, f"inline(arrays_zip(runs, {initial_states})) AS (run, opening)"
    )
    states = f"aggregate(run, array(opening), (states, point) -> concat(states, array({build_next_state_sql(last_state)})))"
    points = blocks.selectExpr(
        *keys,
        f"inline(arrays_zip(run, slice({states}, 2, {_BLOCK_SIZE}))) AS (point, state)",
    )
    return points.selectExpr(
        *keys, f"point.day AS {date_col}", f"point.value AS {value_col}", "state.*"
    )
