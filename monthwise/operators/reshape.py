"""Reshaping between long (row per series and date), array (row per series) and wide (row per date) formats."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.execution import estimate_shuffle_partitions
from monthwise.functions.text import quoted, sql_text
from monthwise.operators.aggregates import group_by_with_hash
from monthwise.operators.columns import require_distinct_names
from monthwise.operators.filters import keep_values, require_values
from monthwise.operators.joins import (
    enrich_required,
    fits_broadcast,
    join_with_partitions,
)
from monthwise.operators.skew import SLICE_COL, slice_rows, repartition_in_order
from monthwise.settings import get_task_count

_SERIES_PER_CHUNK = 128


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[str],
    name_col: str = "indicator",
    value_col: str = "amount",
) -> DataFrame:
    """Unpivot measure columns into rows, dropping null values."""
    return require_values(
        df.unpivot([*map(quoted, ids)], [*map(quoted, measures)], name_col, value_col),
        [value_col],
    )


def explode_measures(
    measures: Sequence[str], name_col: str = "indicator", **fields: str
) -> Column:
    """Return a generator expression that emits one row per measure, with ``name_col`` and ``fields``.

    Each field is a SQL template in which ``{0}`` is the measure's name. This unpivots several columns
    per measure at once, such as ``min_{0}`` and ``max_{0}``.
    """
    columns = ", ".join(f"{template} AS {field}" for field, template in fields.items())
    structs = [
        f"struct({sql_text(measure)} AS {name_col}, {columns.format(measure)})"
        for measure in measures
    ]
    return F.expr(f"inline(array({', '.join(structs)}))")


def _collect_series_names(long_df: DataFrame, series_col: str) -> list[str]:
    max_values = int(long_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    names = sorted(
        row[0]
        for row in require_values(long_df, [series_col])
        .select(series_col)
        .distinct()
        .take(max_values + 1)
    )
    if len(names) > max_values:
        raise ValueError(
            f"{series_col} has over {max_values} values: choose some, or write the table as wide CSV sheets"
        )
    return names


def pivot_measures(
    long_df: DataFrame,
    index: Sequence[str],
    series_col: str,
    measures: Sequence[str],
    template: str = "{measure}_{series}",
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per ``index`` with a column per measure and series, named by ``template``.

    Values are not aggregated: duplicate rows for an index and series fail the query. ``names`` selects the
    series. By default all are included, and exceeding ``spark.sql.pivotMaxValues`` raises an error.
    """
    names = _collect_series_names(long_df, series_col) if names is None else list(names)
    output_columns = [
        (measure, name, template.format(measure=measure, series=name))
        for measure in measures
        for name in names
    ]
    require_distinct_names([*index, *[column for _, _, column in output_columns]])

    duplicate_error = F.raise_error(
        F.concat_ws(" ", F.lit("repeated entry:"), *index, series_col)
    )
    cell = F.when(F.count("*") > 1, duplicate_error).otherwise(
        F.first(F.struct(*measures))
    )
    cells = (
        keep_values(long_df, series_col, names)
        .groupBy(*index, series_col)
        .agg(cell.alias("_cell"))
    )
    wide_df = cells.groupBy(*index).agg(
        F.map_from_entries(F.collect_list(F.struct(series_col, "_cell"))).alias(
            "_cells"
        )
    )
    return wide_df.selectExpr(
        *map(quoted, index),
        *[
            f"_cells[{sql_text(name)}].{quoted(measure)} AS {quoted(column)}"
            for measure, name, column in output_columns
        ],
    )


def pivot_series(
    long_df: DataFrame,
    index: Sequence[str],
    series_col: str,
    value_col: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot a single measure with :func:`pivot_measures`, using the series names as column names."""
    return pivot_measures(long_df, index, series_col, [value_col], "{series}", names)


def _with_calendars(
    series: DataFrame,
    calendars: DataFrame,
    scope: Sequence[str],
    series_keys: Sequence[str],
) -> DataFrame:
    """Join each series to its scope's calendar, keeping partitions balanced."""
    num_partitions = estimate_shuffle_partitions(series)
    if num_partitions == get_task_count(series.sparkSession) or fits_broadcast(
        calendars
    ):
        return enrich_required(
            repartition_in_order(series, *scope, *series_keys), calendars, scope
        )
    # Joining on scope alone would reintroduce skew, so replicate each calendar to the slices that need it.
    sliced = slice_rows(series, scope, series_keys)
    replicated_calendars = enrich_required(
        sliced.select(*scope, SLICE_COL).distinct(), calendars, scope
    )
    return join_with_partitions(
        sliced, replicated_calendars, [*scope, SLICE_COL], num_partitions, "inner"
    )


def align_series(
    observations: DataFrame,
    calendars: DataFrame,
    scope: Sequence[str],
    series_keys: Sequence[str],
    date_col: str,
    value_col: str,
    add_metadata: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per series with its scope's ``dates`` and the aligned ``amounts``, null where missing.

    This is an outer join of any number of series on date. ``calendars`` has one row per scope with the
    sorted array ``dates``; a scope with no dates produces no rows. ``observations`` has at most one row
    per series and date, so a series is bounded by the calendar length. A row with a null date includes
    its series in the output but contributes no value. ``add_metadata`` adds columns, such as a name, to
    each series before it is padded to the full calendar.
    """
    point_sql = f"struct({quoted(date_col)} AS day, {quoted(value_col)} AS amount)"
    observed_points = F.expr(
        f"collect_list({point_sql}) FILTER (WHERE {quoted(date_col)} IS NOT NULL) AS known"
    )
    series = (
        group_by_with_hash(observations, [*scope, *series_keys])
        .agg(observed_points)
        .drop("_key_hash")
    )
    series = add_metadata(series) if add_metadata else series
    # Join the calendar after the last shuffle to avoid shuffling the null padding.
    with_dates = _with_calendars(
        series, calendars.filter("size(dates) > 0"), scope, series_keys
    )
    # array_union keeps the observed dates first, so arrays_zip pads exactly the missing dates with null.
    amounts_sql = "sort_array(arrays_zip(array_union(known.day, dates), known.amount)).amount AS amounts"
    return with_dates.selectExpr(
        *[quoted(name) for name in series.columns if name != "known"],
        "dates",
        amounts_sql,
    )


def explode_series(
    series: DataFrame, ids: Sequence[str], date_col: str = "period_date", **arrays: str
) -> DataFrame:
    """Explode each series into one row per date, with a column for each ``name=array`` argument."""
    zip_args = ", ".join(["dates", *arrays.values()])
    return series.selectExpr(
        *ids, f"inline(arrays_zip({zip_args})) AS ({', '.join([date_col, *arrays])})"
    )


def chunk_series(
    series: DataFrame,
    scope: Sequence[str],
    position_col: str,
    *passthrough_columns: str,
    tasks: int | None = None,
) -> DataFrame:
    """Collect consecutive series into chunks of bounded size, each a ``strip`` array sorted by ``position_col``.

    A chunk can be transposed with a row-level expression, so transposing never shuffles individual cells.
    If ``tasks`` is given, the chunks are distributed over that many partitions.
    """
    series_struct = (
        f"struct({', '.join([position_col, 'amounts', *passthrough_columns])})"
    )
    with_chunk_id = series.withColumn(
        "strip_no", F.expr(f"({position_col} - 1) div {_SERIES_PER_CHUNK}")
    )
    if tasks:
        with_chunk_id = with_chunk_id.repartition(tasks, *scope, "strip_no")
    return with_chunk_id.groupBy(*scope, "strip_no").agg(
        F.expr("first(dates) AS dates"),
        F.expr(f"sort_array(collect_list({series_struct})) AS strip"),
    )


def transpose_to_date_rows(
    series: DataFrame,
    scope: Sequence[str],
    position_col: str,
    date_col: str,
    values_col: str,
) -> DataFrame:
    """Transpose to one row per date, with the series' amounts in the array ``values_col``, ordered by ``position_col``."""
    transposed_chunks = chunk_series(series, scope, position_col).selectExpr(
        *scope,
        "strip_no",
        f"""inline(transform(dates, (day, place) -> struct(day, transform(strip, one -> one.amounts[place]))))
            AS ({date_col}, piece)""",
    )
    concatenated = F.expr(
        f"flatten(sort_array(collect_list(struct(strip_no, piece))).piece) AS {values_col}"
    )
    return transposed_chunks.groupBy(*scope, date_col).agg(concatenated)


def sort_panel(
    df: DataFrame, columns: Sequence[str], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Sort ascending with nulls last before writing to a sink.

    A partitioned write preserves the order only if its partition columns come first, so pass them as ``partition_by``.
    """
    return df.orderBy(*partition_by, *[F.asc_nulls_last(name) for name in columns])
