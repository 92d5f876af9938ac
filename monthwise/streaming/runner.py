"""Shared streaming infrastructure: checkpointing, idempotent sinks and backfill from a table."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from monthwise.execution import empty_frame, run_concurrently
from monthwise.operators.aggregates import expr_per_column
from monthwise.plans.incremental import list_batch_dates
from monthwise.settings import get_task_count
from monthwise.sources.keyed_table import DEFAULT_PARTITION, KeyedTable
from monthwise.storage import exists, make_folder, move, create_scratch_folder

# Number of micro-batches that a backfill splits each table into.
BACKFILL_MICRO_BATCHES = 3

_STATE_STORE = "spark.sql.streaming.stateStore"
_STREAM_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint and output under ``folder``.

    A job restarted on the same folder resumes from its checkpoint with exactly-once semantics.
    """

    # Whether the job is more efficient when a feed's batches arrive in chronological order.
    expects_batch_order = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query and its sink, without setting a checkpoint location or trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with a trigger ``interval`` such as ``"1 minute"``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        defaults = {
            **_STREAM_DEFAULTS,
            "spark.sql.shuffle.partitions": str(get_task_count(self.spark)),
        }
        # A query copies the session config at startup, so set the defaults temporarily. User settings take precedence.
        with _start_lock:
            missing_keys = [
                key for key in defaults if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in missing_keys:
                    self.spark.conf.set(key, defaults[key])
                return writer.start()
            finally:
                for key in missing_keys:
                    self.spark.conf.unset(key)

    def latest_rows(
        self,
        name: str,
        keys: Sequence[str],
        schema: str,
        partition: str = DEFAULT_PARTITION,
    ) -> KeyedTable:
        """Return a keyed table that resolves each key to its row from the latest micro-batch (``epoch``)."""

        def keep_latest(df: DataFrame) -> DataFrame:
            value_cols = [column for column in df.columns if column not in keys]
            return (
                df.groupBy(*keys)
                .agg(*expr_per_column("max_by({0}, epoch)", value_cols))
                .select(*df.columns)
            )

        return KeyedTable(
            self.spark,
            f"{self.folder}/{name}",
            f"{schema}, epoch bigint",
            keep_latest,
            partition=partition,
        )

    def appended_rows(self, name: str, schema: str) -> DataFrame:
        """Read all rows appended to the Parquet directory ``name``, or an empty DataFrame if it does not exist."""
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def backfill(
        self, *tables: DataFrame, num_chunks: int = BACKFILL_MICRO_BATCHES
    ) -> DataFrame:
        """Stream archived tables through a new job and return its result.

        Each table is staged as files in ``num_chunks`` chunks. The query stops after each chunk and
        resumes from its checkpoint, as a scheduled job would.
        """
        root = create_scratch_folder(self.spark, "backfill")
        folders = [f"{root}/{index}" for index in range(len(tables))]
        run_concurrently(
            self.spark,
            *[
                partial(self._stage, *pair, num_chunks)
                for pair in zip(tables, folders, strict=True)
            ],
        )
        streams = [
            self.spark.readStream.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{folder}/inbox")
            for table, folder in zip(tables, folders, strict=True)
        ]
        for chunk in range(num_chunks):
            for folder in folders:
                if exists(self.spark, f"{folder}/staged/wave={chunk}"):
                    move(
                        self.spark,
                        f"{folder}/staged/wave={chunk}",
                        f"{folder}/inbox/{chunk}",
                    )
            self.start(*streams).awaitTermination()
        return self.result()

    def _stage(self, table: DataFrame, folder: str, num_chunks: int) -> None:
        if self.expects_batch_order:
            dates = list_batch_dates(table)
            boundaries = [
                dates[len(dates) * chunk // num_chunks]
                for chunk in range(1, num_chunks)
                if dates
            ]
            chunk_col = sum(
                ((F.col("batch") >= boundary).cast("int") for boundary in boundaries),
                F.lit(0),
            )
        else:
            chunk_col = F.pmod(F.xxhash64(*table.columns), F.lit(num_chunks))
        table.withColumn("wave", chunk_col).write.partitionBy("wave").parquet(
            f"{folder}/staged"
        )
        make_folder(self.spark, f"{folder}/inbox")


def upsert_into(updates: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into a table created by :meth:`StreamJob.latest_rows`."""

    def upsert_batch(batch_df: DataFrame, epoch: int) -> None:
        if epoch > table.last_version():
            table.upsert(batch_df.withColumn("epoch", F.lit(epoch)), epoch)
        else:
            # A replayed micro-batch is already written, but must still be evaluated for its state to be committed.
            batch_df.write.format("noop").mode("overwrite").save()

    return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
