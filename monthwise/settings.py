"""Size limits, read from the Spark configuration so they can be tuned per cluster.

These settings only control how work is partitioned. They never affect results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer stored under ``key`` in the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Skew threshold: groups at or below this row count are never split, regardless of their share of the table.
HOT_GROUP_ROWS = Setting("spark.monthwise.hotGroupRows", 100_000)

# Approximate maximum number of cells per part of a wide CSV table. Each part has at least one line.
PART_CELLS = Setting("spark.monthwise.partCells", 2_000_000)

# Target number of wide CSV cells rendered per task.
TASK_CELLS = Setting("spark.monthwise.taskCells", 1_000_000)

# Maximum number of batch folders per query plan. Larger runs process them in successive chunks.
BATCHES_PER_PLAN = Setting("spark.monthwise.batchesPerPlan", 10_000)

# Maximum number of series per matrix multiplication.
TILE_SERIES = Setting("spark.monthwise.tileSeries", 1_024)

# Target size of a block, the unit of work for parsing a series file.
BLOCK_BYTES = Setting("spark.monthwise.blockBytes", 64 * 1024)

# Size above which a series file in a directory tree is read by multiple tasks.
WHOLE_FILE_BYTES = Setting("spark.monthwise.wholeFileBytes", 32 * 1024 * 1024)

# Target on-disk input size per shuffle task. Compressed rows are tens of times larger in memory.
TASK_BYTES = Setting("spark.monthwise.taskBytes", 2 * 1024 * 1024)

# Approximate maximum uncompressed CSV size per monthly calendar task, regardless of size on disk.
TASK_TEXT_BYTES = Setting("spark.monthwise.taskTextBytes", 4 * 1024 * 1024)

# Maximum number of folders a task writes unordered CSV rows to concurrently. Beyond this, it sorts its remaining rows.
OPEN_FILES = Setting("spark.monthwise.openFiles", 100)


def get_task_count(spark: SparkSession) -> int:
    """Return the task count at full parallelism: the configured shuffle partitions, or else one per core."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )
