"""Helpers for detecting data skew and splitting oversized groups across partitions.

Aggregations do not need these, because Spark partially aggregates before the shuffle. Windows and full
outer joins do: they send every row of a group to one task, and adaptive execution cannot split them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.execution import materialize, estimate_shuffle_partitions
from monthwise.functions.text import ColumnOrName
from monthwise.settings import HOT_GROUP_ROWS, get_task_count

SLICE_COL = "_slice"
POSITION_COL = "_position"

_SAMPLE_FRACTION = 0.01

# Salt buckets are smaller than a full partition, because they share it with non-skewed keys.
_PARTS_PER_SHARE = 4


def find_exceeded_skew_threshold(group_sizes: DataFrame, size_col: str) -> int | None:
    """Return the skew threshold if any group exceeds it, otherwise ``None``.

    The threshold is the average row count per task, and at least ``HOT_GROUP_ROWS``. ``group_sizes`` has
    one row per group. Fewer groups than tasks can exceed the threshold, which bounds the number of hot keys.
    """
    spark = group_sizes.sparkSession
    ((max_size, total_size),) = group_sizes.agg(
        F.max(size_col), F.sum(size_col)
    ).collect()
    if max_size is None:
        return None
    threshold = max(HOT_GROUP_ROWS.get(spark), int(total_size // get_task_count(spark)))
    return threshold if max_size > threshold else None


def has_hot_key(df: DataFrame, keys: Sequence[str], weight: str = "1") -> bool:
    """Return whether any group exceeds the skew threshold. Triggers one counting job.

    ``weight`` is a SQL expression for each row's contribution to its group's size, such as an array's length.
    """
    return (
        find_exceeded_skew_threshold(
            df.groupBy(*keys).agg(F.expr(f"sum({weight}) AS _rows")), "_rows"
        )
        is not None
    )


def sample_hot_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the keys with too many rows for one partition, with their salt bucket counts in ``_parts``.

    There are fewer hot keys than partitions. They are estimated from a sample, so they may affect partitioning
    but never query results. They are materialized because every downstream consumer must see the same keys.
    """
    sample = df.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
    threshold = max(
        sample.count() / num_partitions,
        HOT_GROUP_ROWS.get(df.sparkSession) * _SAMPLE_FRACTION,
    )
    hot_keys = (
        sample.groupBy(*keys)
        .agg(F.expr("count(*) AS _rows"))
        .filter(F.col("_rows") > threshold)
    )
    return materialize(
        hot_keys.select(
            *keys, F.ceil(F.col("_rows") * _PARTS_PER_SHARE / threshold).alias("_parts")
        )
    )


def slice_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows into evenly sized slices, regardless of group boundaries.

    Adds ``SLICE_COL`` and ``POSITION_COL``, which increases in sort order and is consecutive within a slice.
    Range boundaries are sampled, so the result is materialized: every downstream consumer must see the same slices.
    """
    partitioned = df.repartitionByRange(
        estimate_shuffle_partitions(df), *keys, *order
    ).sortWithinPartitions(*keys, *order)
    return materialize(
        partitioned.withColumns(
            {
                SLICE_COL: F.spark_partition_id(),
                POSITION_COL: F.monotonically_increasing_id(),
            }
        )
    )


def repartition_in_order(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Range-partition the rows by ``columns`` into evenly sized partitions.

    Use it before a step that multiplies rows and before partitioned writes: a small group stays in
    one partition, and so in one file, while a large group is spread over many.
    """
    return df.repartitionByRange(estimate_shuffle_partitions(df), *columns)
