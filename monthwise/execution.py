"""Helpers for multi-action plans: materialization, caching, metadata DataFrames and concurrent execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from monthwise.settings import TASK_BYTES, get_task_count
from monthwise.storage import create_scratch_folder

T = TypeVar("T")

# Sentinel size that the planner reports for a table with no size statistics.
_UNKNOWN_SIZE = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size of the files that ``df`` scans from available plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sizes = [int(scan.computeStats().sizeInBytes()) for scan in scans]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def estimate_shuffle_partitions(df: DataFrame, expansion_factor: int = 1) -> int:
    """Estimate the shuffle partition count: at least full parallelism, growing with the input to bound task size.

    ``expansion_factor`` scales the input size for plans that multiply rows after the scan.
    """
    spark = df.sparkSession
    return max(
        get_task_count(spark),
        expansion_factor * estimate_input_bytes(df) // TASK_BYTES.get(spark),
    )


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    This truncates the lineage, tolerates executor loss and gives the planner accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'step')}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed from the lineage."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def with_session_conf(df: DataFrame, key: str, value: object) -> DataFrame:
    """Bind ``df`` to a cloned session with one config override, so that concurrent actions are unaffected."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    cloned_session.conf().set(key, str(value))
    return DataFrame(
        spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
            cloned_session, df._jdf.logicalPlan()
        ),
        spark,
    )


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from metadata rows, such as batch dates or file names."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema. The optimizer prunes joins and unions with it."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
