"""Helpers for grouping rows by key while keeping task size bounded, even for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.llm.arrays import run_offsets
from monthwise.llm.corpus import Columns, arrow_schema, to_record_batch
from monthwise.operators.components import connected_components
from monthwise.settings import get_task_count

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CHUNK_ROWS = 1024


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory and let Spark clean up its shuffle files.

    A multi-step job then only needs enough local disk for its largest step, not for all steps combined.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``count``."""
    return stored(df.groupBy(*keys).count().filter("count > 1"))


def find_bucket_collisions(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that share a *bucket* (the same ``keys``) with another row, with the bucket's ``count``."""
    return stored(postings.join(find_duplicate_keys(postings, keys), list(keys)))


def find_bucket_components(
    buckets: DataFrame,
    keys: Sequence[str],
    block_rows: int,
    find_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return connected components as ``(node, leader)``, equivalent to comparing all pairs in each bucket.

    ``buckets`` is the output of :func:`find_bucket_collisions`. ``find_links`` receives rows assigned
    to a ``tile`` of bounded size and returns the links within each tile.

    The first pass salts oversized buckets into blocks that are searched independently. Each bucket is
    split differently, so this linear pass already connects large groups of near-duplicates. Nodes in
    the same component need no comparison, so the second pass only compares the nodes outside a
    bucket's largest component against all of the bucket's blocks.
    """
    salt = F.xxhash64(*keys, "node")

    def count_blocks(size: Column) -> Column:
        return F.ceil(size / block_rows)

    salted = buckets.withColumn(
        "tile", F.xxhash64(*keys, F.pmod(salt, count_blocks(F.col("count"))))
    )
    leaders = connected_components(find_links(salted), [])
    oversized = buckets.filter(F.col("count") > block_rows)
    if oversized.isEmpty():
        return leaders

    nodes = oversized.join(leaders, "node", "left").withColumn(
        "leader", F.coalesce("leader", "node")
    )
    component_sizes = nodes.groupBy(*keys, "leader").agg(F.count("*").alias("size"))
    largest_components = stored(
        component_sizes.groupBy(*keys).agg(
            F.max(F.struct("size", "leader")).alias("largest")
        )
    )
    is_outside = F.col("leader") != F.col("largest.leader")
    largest_size = F.col("largest.size")
    outside_blocks = count_blocks(F.col("count") - largest_size)
    inside_blocks = count_blocks(largest_size)
    block_id = F.when(is_outside, F.pmod(salt, outside_blocks)).otherwise(
        outside_blocks + F.pmod(salt, inside_blocks)
    )
    other_block_ids = F.sequence(
        F.lit(0),
        F.when(is_outside, outside_blocks + inside_blocks).otherwise(outside_blocks)
        - 1,
    )
    unresolved = nodes.join(largest_components, list(keys)).filter(
        largest_size < F.col("count")
    )
    block_pairs = unresolved.withColumn("other", F.explode(other_block_ids)).filter(
        block_id != F.col("other")
    )
    tiles = block_pairs.withColumn(
        "tile",
        F.xxhash64(*keys, F.least(block_id, "other"), F.greatest(block_id, "other")),
    )
    return connected_components(leaders.unionByName(find_links(tiles)), [])


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key``.

    Many small groups share one call, whereas a grouped map would make one call per group. The caller
    must bound the group size.
    """
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(func(chunk), output_schema)
            for chunk in _rebatch_by_group(batches, key)
        )

    return (
        df.repartition(get_task_count(df.sparkSession), key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    remainder = None
    for input_batch in batches:
        batch = (
            input_batch
            if remainder is None
            else pa.concat_batches([remainder, input_batch])
        )
        group_starts = run_offsets(batch[key].to_numpy())[:-1]
        offset = 0
        while (next_group := np.searchsorted(group_starts, offset + _CHUNK_ROWS)) < len(
            group_starts
        ):
            yield batch[offset : group_starts[next_group]]
            offset = int(group_starts[next_group])
        remainder = batch[offset:]
    if remainder is not None and remainder.num_rows:
        yield remainder
