"""Infer processing status from the file listing of a store whose layers share the same folder layout.

In such a store, a raw folder is considered processed once the matching folder in the transformed layer
contains an output file. This package's jobs track status in a ledger instead, and can adopt such a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.text import parent_folder, path_segment
from monthwise.operators.joins import drop_matching, enrich, enrich_required
from monthwise.sources.file_store import (
    RAW,
    TRANSFORMED,
    open_store,
    filter_raw_csv_files,
)

# Feeds with Parquet output. All other feeds output CSV.
PARQUET_FEEDS = ("dated", "quarterly")


def find_processed_folders(listing: DataFrame) -> DataFrame:
    """Return each raw ``folder`` that has outputs, with their latest modification time as ``finished_at``."""
    path = F.col("file_path")
    suffix = F.when(path_segment(path, 2).isin(*PARQUET_FEEDS), ".parquet").otherwise(
        ".csv"
    )
    outputs = listing.filter(path.startswith(f"{TRANSFORMED}/") & path.endswith(suffix))
    raw_folder = F.regexp_replace(parent_folder(path), f"^{TRANSFORMED}", RAW).alias(
        "folder"
    )
    return outputs.groupBy(raw_folder).agg(F.max("modified_at").alias("finished_at"))


def find_unprocessed_files(listing: DataFrame) -> DataFrame:
    """Return the raw files in folders that have no outputs, along with their ``feed``."""
    raw_files = filter_raw_csv_files(listing).select(
        "file_path", path_segment("file_path", 2).alias("feed"), "folder"
    )
    return drop_matching(raw_files, find_processed_folders(listing), ["folder"])


def find_pending_files(listing: DataFrame) -> DataFrame:
    """Return the files from :func:`find_unprocessed_files`, each with its folder's raw file count."""
    file_counts = (
        filter_raw_csv_files(listing)
        .groupBy("folder")
        .agg(F.expr("count(*) AS files_in_folder"))
    )
    return enrich(find_unprocessed_files(listing), file_counts, ["folder"])


def find_late_arriving_files(listing: DataFrame) -> DataFrame:
    """Return the raw files that arrived after their folder was processed. Incremental runs skip these files."""
    joined = enrich_required(
        filter_raw_csv_files(listing), find_processed_folders(listing), ["folder"]
    )
    return joined.filter("modified_at > finished_at").select(
        "file_path", "folder", "modified_at", "finished_at"
    )


def pending_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw files in folders that have no transformed output yet."""
    return find_pending_files(open_store(spark, tables).listing())


def late_raw_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return the raw files that arrived after their folder was processed."""
    return find_late_arriving_files(open_store(spark, tables).listing())
