"""Aggregation operators. All pre-aggregate hot keys before the shuffle, so each task emits one row per hot key.

They ignore nulls but not NaN; see :func:`monthwise.operators.columns.nullify_nans`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from monthwise.execution import estimate_shuffle_partitions
from monthwise.functions.dates import month_start
from monthwise.functions.text import ColumnOrName, quoted
from monthwise.operators.columns import union_feeds
from monthwise.operators.filters import require_values
from monthwise.operators.joins import drop_matching, keep_matching
from monthwise.operators.skew import sample_hot_keys
from monthwise.settings import get_task_count


def expr_per_column(
    template: str, columns: Sequence[str], prefix: str = ""
) -> list[Column]:
    """Build one SQL expression per column, aliased ``prefix + name``. ``{0}`` in ``template`` is the column."""
    return [
        F.expr(f"{template.format(quoted(name))} AS {quoted(prefix + name)}")
        for name in columns
    ]


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, check_skew: bool = True
) -> DataFrame:
    """Aggregate by nearly unique keys, keeping task size bounded as the input grows.

    Map-side aggregation on such keys fills task memory and barely reduces the shuffle, so for large
    inputs it is only used for hot keys. Pass ``check_skew=False`` if the keys cannot be skewed.
    """
    num_partitions = estimate_shuffle_partitions(df)
    if num_partitions == get_task_count(df.sparkSession):
        parts = [df]
    elif (
        check_skew
        and not (
            hot_keys := F.broadcast(sample_hot_keys(df, keys, num_partitions))
        ).isEmpty()
    ):
        parts = [
            drop_matching(df, hot_keys, keys).repartition(num_partitions, *keys),
            keep_matching(df, hot_keys, keys),
        ]
    else:
        parts = [df.repartition(num_partitions, *keys)]
    return union_feeds([part.groupBy(*keys).agg(*aggregates) for part in parts])


def average_duplicate_readings(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, averaging each measure. Rows with a null key are dropped."""
    return aggregate_high_cardinality(
        require_values(df, keys), keys, *expr_per_column("avg({0})", measures)
    )


def group_stats(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the ``avg_X``, then ``min_X``, then ``max_X`` columns per group. Rows with a null key are dropped."""
    statistics = [
        column
        for name in ("avg", "min", "max")
        for column in expr_per_column(name + "({0})", measures, f"{name}_")
    ]
    return require_values(df, keys).groupBy(*keys).agg(*statistics)


def cross_section_stats(
    df: DataFrame, period_cols: Sequence[str], entity_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute :func:`group_stats` per period, weighting entities equally regardless of their number of readings.

    Periods with no non-null values are omitted.
    """
    # Nulls do not affect the statistics, so drop rows whose measures are all null before the shuffle.
    non_null = df.filter(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in measures)
    )
    return group_stats(
        average_duplicate_readings(non_null, [*period_cols, entity_col], measures),
        period_cols,
        measures,
    )


def group_sum(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per group, returning 0 if all values are null. Rows with a null key are dropped."""
    return roll_up_entities(df, keys, measures, ())


def roll_up_entities(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str], avg_cols: Sequence[str]
) -> DataFrame:
    """Per group, sum ``sum_cols`` (0 if all null) and take the unweighted mean of ``avg_cols`` (null if all null)."""
    return (
        require_values(df, keys)
        .groupBy(*keys)
        .agg(
            *expr_per_column("coalesce(sum({0}), 0)", sum_cols),
            *expr_per_column("avg({0})", avg_cols),
        )
    )


def period_snapshot(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    tiebreakers: Sequence[str],
    last_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Group by ``keys`` and ``month_start``, taking the last non-null value of ``last_cols`` and summing ``sum_cols``.

    Rows are ordered by ``date_col``, then by ``tiebreakers`` with nulls last. Each column is resolved independently.
    """
    order_sql = ", ".join(
        [
            quoted(date_col),
            *[f"isnull({quoted(name)}), {quoted(name)}" for name in tiebreakers],
        ]
    )
    return (
        require_values(df, [*keys, date_col])
        .withColumn("_order", F.expr(f"struct({order_sql})"))
        .groupBy(*keys, month_start(date_col).alias("month_start"))
        .agg(
            *expr_per_column("max_by({0}, IF({0} IS NULL, NULL, _order))", last_cols),
            *expr_per_column("coalesce(sum({0}), 0)", sum_cols),
        )
    )


def resample_first(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Group by ``keys`` and ``month_start``, returning the earliest non-null ``value_col`` and any ``extra_aggs``."""
    earliest = expr_per_column(
        f"min_by({{0}}, IF({{0}} IS NULL, NULL, {quoted(date_col)}))", [value_col]
    )
    return df.groupBy(*keys, month_start(date_col).alias("month_start")).agg(
        *earliest, *extra_aggs
    )


def group_by_with_hash(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` with a leading ``_key_hash`` to speed up sort-based aggregation of strings, structs or arrays.

    Spark sorts fastest when the prefix of the first key differs. Leading with the hash makes that true for most groups.
    """
    return df.groupBy(F.hash(*keys).alias("_key_hash"), *keys)


def _keep_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_name: str,
    *extra_aggs: Column,
) -> DataFrame:
    struct_cols = [
        *order_by,
        *[name for name in df.columns if name not in (*keys, *order_by)],
    ]
    deduped = group_by_with_hash(df, keys).agg(
        F.expr(f"{agg_name}(struct({', '.join(map(quoted, struct_cols))})) AS _kept"),
        *extra_aggs,
    )
    select_exprs = [
        quoted(name) if name in keys else f"_kept.{quoted(name)}" for name in df.columns
    ]
    return deduped.selectExpr(
        *select_exprs, *map(quoted, deduped.columns[len(keys) + 2 :])
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_by`` and adding any per-group ``extra_aggs``.

    Nulls sort first. The remaining columns break ties, so the result does not depend on partitioning.
    """
    return _keep_extreme(df, keys, order_by, "min", *extra_aggs)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, but keep the row with the highest ``order_by``."""
    return _keep_extreme(df, keys, order_by, "max", *extra_aggs)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank_no``. Spark prunes each task's rows before the shuffle."""
    ranked = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"rank_no <= {limit}")


def value_counts(
    df: DataFrame, column: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count the rows (``n_rows``) for each non-null value of ``column`` within each group."""
    return (
        require_values(df, [column])
        .groupBy(*group_keys, column)
        .agg(F.expr("count(*) AS n_rows"))
    )


def find_complete_batches(
    inputs: Sequence[DataFrame], batch_col: str = "batch"
) -> DataFrame:
    """Return the batches that have at least one row in every input DataFrame."""
    tagged = union_feeds(
        [
            df.selectExpr(batch_col, f"{1 << bit} AS _input")
            for bit, df in enumerate(inputs)
        ]
    )
    input_counts = tagged.groupBy(batch_col).agg(
        F.expr("bit_count(bit_or(_input)) AS _inputs")
    )
    return input_counts.filter(f"_inputs = {len(inputs)}").select(batch_col)
