"""Skew-aware window operators with exact results.

Each takes ``split``. By default it counts the rows per group and uses a plain window if there is no hot key.
Otherwise it range-partitions the table into even slices and gives each slice the minimal state it needs from
the preceding ones. Pass ``False`` when groups are known to be small, or ``True`` to slice without counting.
``order`` must have no ties within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.functions.dates import month_range
from monthwise.functions.text import ColumnOrName, as_column, quoted
from monthwise.operators.aggregates import expr_per_column, top_per_group
from monthwise.operators.joins import enrich
from monthwise.operators.skew import POSITION_COL, SLICE_COL, has_hot_key, slice_rows

_OVERLAP_COL = "_borrowed"


def _must_split(df: DataFrame, keys: Sequence[str], split: bool | None) -> bool:
    return has_hot_key(df, keys) if split is None else split


class OrderedGroups:
    """Rows prepared for window expressions that look back at most ``lookback`` rows.

    Add columns to ``rows`` with expressions over ``window``, then pass the result to :meth:`finish`.
    When groups are split, each slice includes overlap rows from the preceding slices, which :meth:`finish` removes.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        lookback: int,
        split: bool | None = None,
    ) -> None:
        self._keys = keys
        self._split = _must_split(df, keys, split)
        if self._split:
            sliced = slice_rows(df, keys, order)
            trailing_rows = top_per_group(
                sliced, [SLICE_COL], [F.desc(POSITION_COL)], lookback
            ).drop("rank_no")
            # A slice may hold a single row, so replicate the trailing rows to the next ``lookback`` slices.
            overlap_rows = trailing_rows.withColumn(
                SLICE_COL,
                F.expr(f"explode(sequence({SLICE_COL} + 1, {SLICE_COL} + {lookback}))"),
            )
            self.rows = sliced.withColumn(_OVERLAP_COL, F.lit(False)).unionByName(
                overlap_rows.withColumn(_OVERLAP_COL, F.lit(True))
            )
            self.window = Window.partitionBy(*keys, SLICE_COL).orderBy(POSITION_COL)
        else:
            self.rows = df
            self.window = Window.partitionBy(*keys).orderBy(*order)

    def with_group_minimum(
        self, rows: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the minimum of ``value`` over the whole group as column ``name``."""
        if not self._split:
            group_window = self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return rows.withColumn(name, F.min(value).over(group_window))
        return enrich(
            rows,
            self.finish(rows).groupBy(*self._keys).agg(F.min(value).alias(name)),
            self._keys,
        )

    def finish(self, rows: DataFrame) -> DataFrame:
        """Remove the overlap rows and the helper columns."""
        return (
            rows.filter(f"NOT {_OVERLAP_COL}").drop(
                _OVERLAP_COL, SLICE_COL, POSITION_COL
            )
            if self._split
            else rows
        )


def cumulative_to_delta(running_total: ColumnOrName, window: WindowSpec) -> Column:
    """Return the difference from the previous row's running total, treating a null or missing previous total as 0."""
    return as_column(running_total) - F.zeroifnull(F.lag(running_total).over(window))


def suppress_corrections(df: DataFrame, delta: str) -> DataFrame:
    """Flag rows with a negative ``delta`` as ``is_correction`` and set their delta to 0."""
    is_negative = f"coalesce({quoted(delta)} < 0, false)"
    return df.withColumns(
        {
            "is_correction": F.expr(is_negative),
            delta: F.expr(f"IF({is_negative}, 0, {quoted(delta)})"),
        }
    )


def zero_first_delta(
    rows: DataFrame, groups: OrderedGroups, date: str, delta: str
) -> DataFrame:
    """Set ``delta`` to 0 on each group's first date that has a non-correction row.

    A running total includes unknown prior history, so its first value is not an increase.
    """
    with_first_date = groups.with_group_minimum(
        rows, "_first_date", F.expr(f"IF(is_correction, NULL, {quoted(date)})")
    )
    return with_first_date.withColumn(
        delta, F.expr(f"IF({quoted(date)} = _first_date, 0, {quoted(delta)})")
    ).drop("_first_date")


def rolling_mean(value: ColumnOrName, window: WindowSpec, rows: int) -> Column:
    """Return the mean over the current and ``rows - 1`` preceding rows, or null if any is missing or null."""
    frame = window.rowsBetween(1 - rows, Window.currentRow)
    return F.when(F.count(value).over(frame) == rows, F.avg(value).over(frame))


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: dict[str, str],
    split: bool | None = None,
) -> DataFrame:
    """For each ``{new name: column}``, add the column's value from the group's previous row, or null."""
    groups = OrderedGroups(df, keys, order, 1, split)
    lagged = {
        name: F.lag(column).over(groups.window) for name, column in columns.items()
    }
    return groups.finish(groups.rows.withColumns(lagged))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    row_number_col: str,
    count_col: str | None = None,
    split: bool | None = None,
) -> DataFrame:
    """Add the 1-based row number per group as ``row_number_col``, and optionally the group size as ``count_col``."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    if not _must_split(df, keys, split):
        window = Window.partitionBy(*keys).orderBy(*order)
        numbered = df.withColumn(
            row_number_col, F.row_number().over(window).cast("bigint")
        )
        return (
            numbered.withColumn(
                count_col, F.count("*").over(window.rowsBetween(*unbounded_frame))
            )
            if count_col
            else numbered
        )

    sliced = slice_rows(df, keys, order)
    slice_window = Window.partitionBy(*keys).orderBy(SLICE_COL)
    slice_stats = sliced.groupBy(*keys, SLICE_COL).agg(
        F.expr("count(*) AS _rows"), F.expr(f"max({POSITION_COL}) AS _last")
    )
    offsets = slice_stats.withColumn(
        "_shift", F.sum("_rows").over(slice_window) - F.col("_last")
    )
    if count_col:
        offsets = offsets.withColumn(
            count_col, F.sum("_rows").over(slice_window.rowsBetween(*unbounded_frame))
        )
    # Materialize the offsets so that the planner sees how small that table is before shuffling any rows.
    numbered = enrich(sliced, materialize(offsets), [*keys, SLICE_COL]).withColumn(
        row_number_col, F.expr(f"{POSITION_COL} + _shift")
    )
    return numbered.select(
        *map(quoted, [*df.columns, row_number_col, *([count_col] if count_col else [])])
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
    split: bool | None = None,
) -> DataFrame:
    """Replace each null in ``columns`` with the last preceding non-null value in the same group."""

    def build_fill_exprs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: F.last(name, ignorenulls=True).over(frame) for name in columns}

    if not _must_split(df, keys, split):
        return df.withColumns(
            build_fill_exprs(
                Window.partitionBy(*keys).orderBy(*order), Window.currentRow
            )
        )

    sliced = slice_rows(df, keys, order)
    slice_last_values = sliced.groupBy(*keys, SLICE_COL).agg(
        *expr_per_column(
            f"max_by({{0}}, IF({{0}} IS NULL, NULL, {POSITION_COL}))", columns
        )
    )
    slice_initial_values = slice_last_values.withColumns(
        build_fill_exprs(Window.partitionBy(*keys).orderBy(SLICE_COL), -1)
    )
    filled_slices = sliced.withColumns(
        build_fill_exprs(
            Window.partitionBy(*keys, SLICE_COL).orderBy(POSITION_COL),
            Window.currentRow,
        )
    )
    return (
        enrich(
            filled_slices,
            slice_initial_values.select(
                *keys, SLICE_COL, F.struct(*columns).alias("_opening")
            ),
            [*keys, SLICE_COL],
        )
        .withColumns(
            {name: F.coalesce(name, f"_opening.{quoted(name)}") for name in columns}
        )
        .drop("_opening", SLICE_COL, POSITION_COL)
    )


def build_change_history(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    split: bool | None = None,
) -> DataFrame:
    """Build an SCD Type 2 history of ``value_col`` from observations that are unique by keys and ``time_col``.

    A version starts at the first observation and at every change, using null-safe comparison. Each has
    ``version_no``, ``valid_from`` and an exclusive ``valid_to``, which is null for the current version.
    """
    split = _must_split(df, keys, split)
    with_previous = with_lag(
        df,
        keys,
        [time_col],
        {"_time_before": time_col, "_value_before": value_col},
        split,
    )
    changes = with_previous.filter(
        f"_time_before IS NULL OR NOT ({quoted(value_col)} <=> _value_before)"
    )
    changes = changes.select(*keys, value_col, F.col(time_col).alias("valid_from"))
    versions = number_rows(changes, keys, ["valid_from"], "version_no", split=split)
    return with_lag(
        versions, keys, [F.desc("valid_from")], {"valid_to": "valid_from"}, split
    )


def fill_calendar(
    df: DataFrame, keys: Sequence[str], period_col: str, unit: str
) -> DataFrame:
    """Forward-fill each missing ``"day"`` or ``"month"`` between a group's rows, flagging added rows as ``is_filled``.

    ``df`` must be unique by keys and period, so a group is bounded by the calendar length.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    intervals = df.withColumn(
        "_until", F.coalesce(F.date_sub(next_period, 1), period_col)
    )
    periods = {"day": F.sequence, "month": month_range}[unit](period_col, "_until")
    exploded = intervals.select("*", F.posexplode(periods).alias("_step", "_period"))
    filled = exploded.withColumns(
        {period_col: F.col("_period"), "is_filled": F.expr("_step > 0")}
    )
    return filled.drop("_until", "_step", "_period")


def quantile_bucket(rank_col: str, count_col: str, num_buckets: int = 100) -> Column:
    """Return the 0-based, right-closed quantile bin of a rank between 1 and ``count_col``.

    This differs from ``ntile``, which makes bins of equal count. Integer arithmetic keeps a rank
    that falls exactly on a bin edge in the lower bin.
    """
    rank_col = quoted(rank_col)
    count_col = quoted(count_col)
    return F.expr(
        f"int(IF({rank_col} = 1, 0, ({num_buckets} * ({rank_col} - 1) - 1) div ({count_col} - 1)))"
    )
