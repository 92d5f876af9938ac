"""Streaming deduplication of search extracts into the append-only cleaned layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthwise.plans.search.monthly import CLEANED_COLUMNS, ROW_IDENTITY, as_cleaned
from monthwise.sources.tables import load_table
from monthwise.sources.typed_csv import write_table
from monthwise.storage import create_output_folder
from monthwise.streaming.runner import StreamJob


class WeeklyDeduplicationStream(StreamJob):
    """Append each distinct weekly row exactly once, regardless of how late its duplicates arrive.

    Streaming ``dropDuplicates`` would send all duplicates of a row to one task. Partial aggregation combines
    them before the shuffle; a row is new if it was first and last seen in the same micro-batch.
    """

    def writer(self, extracts: DataFrame) -> DataStreamWriter:
        # In a streaming query this is the micro-batch timestamp, which is stable across replays.
        timestamped = extracts.withColumn("arrived", F.current_timestamp())
        deduplicated = timestamped.groupBy(*ROW_IDENTITY).agg(
            F.expr("min(arrived) = max(arrived) AS is_new")
        )
        return (
            as_cleaned(deduplicated.filter("is_new"))
            .writeStream.outputMode("update")
            .foreachBatch(self._append)
        )

    def _append(self, batch_df: DataFrame, epoch: int) -> None:
        write_table(
            batch_df.withColumn("epoch", F.lit(epoch)),
            f"{self.folder}/weeks",
            "parquet",
            ["epoch"],
        )

    def result(self) -> DataFrame:
        return self.appended_rows("weeks", f"{CLEANED_COLUMNS}, epoch bigint").drop(
            "epoch"
        )


def stream_search_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all search extracts and return the deduplicated weekly rows."""
    return WeeklyDeduplicationStream(
        spark, create_output_folder(spark, "stream")
    ).backfill(load_table(spark, tables_dir, "search_interest"))
