"""Null-safe equi-joins on named keys.

Dimension joins have no broadcast hint, because every dimension here grows with the data. Spark
broadcasts a side when its measured size allows it, and otherwise splits hot keys with its adaptive
skew join. That optimization requires both sides to come directly from a shuffle. The null-safe
condition guarantees this, even when the dimension was just aggregated on the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.execution import estimate_input_bytes, estimate_shuffle_partitions
from monthwise.functions.text import quoted
from monthwise.operators.columns import rename_columns, union_feeds
from monthwise.operators.skew import find_exceeded_skew_threshold, sample_hot_keys
from monthwise.settings import get_task_count


def _right_key_alias(key: str) -> str:
    return f"_partner_{key}"


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(_right_key_alias(key))}" for key in keys
    )
    return left.join(
        rename_columns(right, {key: _right_key_alias(key) for key in keys}),
        F.expr(condition),
        how,
    )


def enrich(facts: DataFrame, dimension: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``facts`` to ``dimension``, adding the dimension's non-key columns."""
    return _join(facts, dimension, keys, "left").drop(*map(_right_key_alias, keys))


def fits_broadcast(dimension: DataFrame) -> bool:
    """Return whether a materialized dimension is within Spark's auto-broadcast threshold."""
    return (
        estimate_input_bytes(dimension)
        <= dimension.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def join_with_partitions(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    num_partitions: int,
    how: str,
) -> DataFrame:
    """Run an ``"inner"`` or ``"left"`` shuffle hash join with exactly ``num_partitions`` partitions.

    This avoids sorting the facts. The join keys must not be skewed.
    """

    def repartition_by_key(df: DataFrame) -> DataFrame:
        # Wrapping the keys in a struct makes the comparison null-safe.
        return (
            df.withColumn("_key", F.struct(*keys))
            .drop(*keys)
            .repartition(num_partitions, "_key")
        )

    joined = repartition_by_key(facts).join(
        repartition_by_key(dimension).hint("shuffle_hash"), "_key", how
    )
    columns = [
        *facts.columns,
        *[name for name in dimension.columns if name not in keys],
    ]
    return joined.selectExpr(
        *[f"_key.{quoted(name)}" if name in keys else quoted(name) for name in columns]
    )


def enrich_skew_aware(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`enrich` for a materialized dimension, with partition size bounded regardless of volume or skew.

    Spark's own join uses a fixed partition count, and splits a partition only if it is five times the median size.
    """
    num_partitions = estimate_shuffle_partitions(facts)
    if num_partitions == get_task_count(facts.sparkSession) or fits_broadcast(
        dimension
    ):
        return enrich(facts, dimension, keys)
    hot_keys = sample_hot_keys(facts, keys, num_partitions)
    salted_facts = _salt(facts, hot_keys, keys, F.lit(True), "_is_copy").drop(
        "_is_copy"
    )
    replicated_dimension = _salt(
        dimension, hot_keys, keys, F.lit(False), "_is_copy"
    ).drop("_is_copy")
    return join_with_partitions(
        salted_facts,
        replicated_dimension,
        [*keys, "_salt"],
        max(num_partitions, estimate_shuffle_partitions(dimension)),
        "left",
    ).drop("_salt")


def enrich_required(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`enrich`, but use an inner join so that unmatched facts are dropped."""
    return _join(facts, dimension, keys, "inner").drop(*map(_right_key_alias, keys))


def keep_matching(
    facts: DataFrame, included: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the facts whose keys occur in ``included``, using a left semi join so that rows never fan out."""
    return _join(facts, included, keys, "left_semi")


def drop_matching(
    facts: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left anti join ``facts`` to ``excluded``, returning the rows that :func:`enrich_required` would drop."""
    return _join(facts, excluded, keys, "left_anti")


def build_dimension(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Denormalize two hierarchy levels into distinct child rows with their parent columns, dropping the join keys."""
    return enrich(child.distinct(), parent.distinct(), keys).drop(*keys).distinct()


def merge_panels(
    left: DataFrame, right: DataFrame, keys: Sequence[str], check_skew: bool = True
) -> DataFrame:
    """Full outer join ``left`` and ``right``, coalescing the join keys.

    Spark cannot split a skewed full outer join, so keys are counted first and hot keys are salted.
    Pass ``check_skew=False`` when the keys are known not to be skewed.
    """
    hot_keys = _find_hot_keys(left, right, keys) if check_skew else None
    if hot_keys is None:
        merged = _join(left, right, keys, "full")
    else:
        merged = _join(
            _salt(left, hot_keys, keys, F.col("_left_is_larger"), "_left_is_copy"),
            _salt(right, hot_keys, keys, ~F.col("_left_is_larger"), "_right_is_copy"),
            [*keys, "_salt"],
            "full",
        )
        # Drop unmatched replicas: the same row still has matches under another salt value.
        is_matched = "_left_is_copy IS NOT NULL AND _right_is_copy IS NOT NULL"
        merged = merged.filter(
            f"({is_matched}) OR NOT coalesce(_left_is_copy, _right_is_copy)"
        )
    non_key_columns = [
        quoted(name) for name in [*left.columns, *right.columns] if name not in keys
    ]
    return merged.selectExpr(
        *[
            f"coalesce({quoted(key)}, {quoted(_right_key_alias(key))}) AS {quoted(key)}"
            for key in keys
        ],
        *non_key_columns,
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the keys whose join output exceeds the skew threshold, with their salt bucket counts, or ``None``."""
    tagged_sides = [
        left.select(*keys, F.expr("true AS _is_left")),
        right.select(*keys, F.expr("false AS _is_left")),
    ]
    join_sizes = (
        union_feeds(tagged_sides)
        .groupBy(*keys)
        .agg(
            F.expr("count_if(_is_left) >= count_if(NOT _is_left) AS _left_is_larger"),
            F.expr(
                "greatest(count_if(_is_left), 1D) * greatest(count_if(NOT _is_left), 1D) AS _pairs"
            ),
        )
    )
    threshold = find_exceeded_skew_threshold(join_sizes, "_pairs")
    if threshold is None:
        return None
    return (
        join_sizes.filter(f"_pairs > {threshold}")
        .withColumn("_parts", F.expr(f"ceil(_pairs / {threshold})"))
        .drop("_pairs")
    )


def _salt(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    is_larger: Column,
    replica_flag_col: str,
) -> DataFrame:
    """Salt one side of a join: hash a hot key's larger side into buckets, and replicate its smaller side to each."""
    num_buckets = F.coalesce("_parts", F.lit(1))
    is_replica = is_larger.eqNullSafe(False)
    hashed_salt = F.array(F.pmod(F.xxhash64(*map(quoted, df.columns)), num_buckets))
    salts = F.when(is_replica, F.sequence(F.lit(0), num_buckets - 1)).otherwise(
        hashed_salt
    )
    # There are fewer hot keys than tasks, so the broadcast size is bounded.
    return enrich(df, F.broadcast(hot_keys), keys).select(
        *map(quoted, df.columns),
        is_replica.alias(replica_flag_col),
        F.explode(salts).alias("_salt"),
    )


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    history_date_col: str,
) -> DataFrame:
    """Left join each fact to the latest ``history`` row with the same keys, dated on or before the fact.

    ``history`` must be unique by keys and date. Only distinct fact dates enter the window, so a window
    partition is bounded by the calendar length regardless of how many facts share a key.
    """
    history_columns = [name for name in history.columns if name not in keys]
    history_records = history.select(
        *keys,
        F.col(history_date_col).alias(date_col),
        F.struct(*history_columns).alias("_known"),
    )
    timeline = union_feeds([facts.select(*keys, date_col).distinct(), history_records])
    as_of_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = timeline.withColumn(
        "_latest", F.last("_known", ignorenulls=True).over(as_of_window)
    )
    return enrich(
        facts,
        latest.filter("_known IS NULL").select(*keys, date_col, "_latest.*"),
        [*keys, date_col],
    )
