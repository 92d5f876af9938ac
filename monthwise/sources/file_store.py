"""CSV file stores in which each file has its own header.

A store is backed by either a table of file contents or a directory tree. Both expose raw files as
*blocks*: rows with ``file_path``, ``folder``, ``modified_at``, a ``header`` array, a chunk of
consecutive data ``lines``, and ``first_row``, the 1-based row number of the chunk's first line.
Blocks can be parsed independently, so a large file is distributed across many tasks. Every file has a
block with ``first_row`` equal to 1, including empty files, whose header is an empty array.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import (
    empty_frame,
    estimate_input_bytes,
    materialize,
    estimate_shuffle_partitions,
)
from monthwise.functions.csv_text import csv_fields, split_csv_records, first_csv_record
from monthwise.functions.text import parent_folder
from monthwise.operators.columns import union_feeds
from monthwise.operators.joins import drop_matching, enrich
from monthwise.operators.skew import repartition_in_order
from monthwise.settings import BLOCK_BYTES, TASK_TEXT_BYTES, WHOLE_FILE_BYTES
from monthwise.sources.csv_splits import (
    SPLIT_KEY,
    summarize_splits_with_headers,
    parse_single_line_records,
    scan_lines,
    parse_multiline_records,
)
from monthwise.sources.tables import load_table, get_table_path
from monthwise.storage import (
    escape_pattern,
    exists,
    list_file_uris,
    uri_to_literal_path,
    relative_path,
)

RAW = "raw-data"
CLEANED = "cleaned-data"
TRANSFORMED = "transformed-data"

# Input size multiplier for sizing tasks: a cell takes a few bytes on disk but expands to a full row.
CELL_WEIGHT = 4

_FILE_COLUMNS = ("file_path", "folder", "modified_at")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# File streams skip files this much older than the newest (default: one week). Set high so late files are never skipped.
_MAX_FILE_AGE = "1000000d"


class FileStore(Protocol):
    """Interface to the files in the three layers, with paths such as ``raw-data/<feed>/<delivery>/<name>``."""

    def listing(self) -> DataFrame:
        """Return ``file_path`` and ``modified_at`` for every file without reading its content."""

    def headers(self) -> DataFrame:
        """Return ``file_path`` and ``header`` for each raw ``.csv`` file that has a header."""

    def text_tasks(self) -> int:
        """Estimate the task count for the raw ``.csv`` files from their uncompressed size."""

    def blocks(
        self,
        feed: str | None = None,
        processed: DataFrame | None = None,
        by_folder: bool = False,
        min_tasks: int = 0,
    ) -> DataFrame:
        """Read the raw ``.csv`` files of one or all feeds as blocks, skipping any ``folder`` listed in ``processed``.

        Blocks are distributed evenly across partitions. With ``by_folder``, a folder's small files are co-located.
        Otherwise, there are at least ``min_tasks`` partitions.
        """


def filter_raw_csv_files(
    listing: DataFrame, feed: str | None = None, processed: DataFrame | None = None
) -> DataFrame:
    """Filter a listing to the files that :meth:`FileStore.blocks` reads, and add their ``folder``."""
    path = F.col("file_path")
    files = listing.filter(
        path.startswith(f"{RAW}/{feed}/" if feed else f"{RAW}/") & path.endswith(".csv")
    )
    files = files.withColumn("folder", parent_folder(path))
    return files if processed is None else drop_matching(files, processed, ["folder"])


def _repartition_blocks(
    blocks: DataFrame, by_folder: bool, min_tasks: int
) -> DataFrame:
    if by_folder:
        # Range partitioning balances block counts, not bytes, so hash the full blocks of large files across all ranges.
        partition_key = F.expr(
            "IF(first_row = 1, xxhash64(folder), xxhash64(file_path, first_row))"
        )
        return repartition_in_order(blocks, partition_key, "file_path")
    return blocks.repartition(
        max(min_tasks, estimate_shuffle_partitions(blocks, CELL_WEIGHT)),
        "file_path",
        "first_row",
    )


def _bodies_to_blocks(files: DataFrame, by_folder: bool, min_tasks: int) -> DataFrame:
    """Convert file bodies to blocks.

    Only large bodies are parsed before the shuffle, to split them into chunks that each repeat the header.
    """
    block_bytes = BLOCK_BYTES.get(files.sparkSession)
    chunks = (
        files.withColumn(
            "records",
            F.when(F.octet_length("body") > block_bytes, split_csv_records("body")),
        )
        .withColumn(
            "step",
            F.expr(
                f"int(greatest(1, size(records) * {block_bytes}L div greatest(1, octet_length(body))))"
            ),
        )
        .selectExpr(
            *_FILE_COLUMNS,
            r"""inline(IF(
                size(records) > 1,
                transform(sequence(1, size(records) - 1, step), first -> struct(
                    bigint(first) AS first_row, concat_ws('\n', records[0], slice(records, first + 1, step)) AS body)),
                array(struct(1L AS first_row, coalesce(body, '') AS body))))""",
        )
    )
    parsed = _repartition_blocks(chunks, by_folder, min_tasks).select(
        *_FILE_COLUMNS,
        "first_row",
        F.explode(F.array(split_csv_records("body"))).alias("records"),
    )
    header = F.coalesce(csv_fields(F.get("records", 0)), F.array()).alias("header")
    # Emit header and lines from a generator so they are evaluated once, even if downstream filters reference them.
    block = F.array(
        F.struct(header, F.expr("slice(records, 2, size(records)) AS lines"))
    )
    return parsed.select(*_FILE_COLUMNS, "first_row", F.inline(block))


@dataclass(frozen=True)
class TableFileStore:
    """A file store backed by a table of ``file_path``, ``modified_at`` and ``body``."""

    files: DataFrame

    def listing(self) -> DataFrame:
        return self.files.select("file_path", "modified_at")

    def headers(self) -> DataFrame:
        first_lines = filter_raw_csv_files(self.files).select(
            "file_path", first_csv_record("body").alias("line")
        )
        return first_lines.filter("line != ''").select(
            "file_path", csv_fields("line").alias("header")
        )

    def text_tasks(self) -> int:
        # Deliveries that repeat historical data compress extremely well, so measuring their size requires a scan.
        ((total_bytes,),) = (
            filter_raw_csv_files(self.files)
            .agg(F.expr("coalesce(sum(octet_length(body)), 0)"))
            .collect()
        )
        return total_bytes // TASK_TEXT_BYTES.get(self.files.sparkSession)

    def blocks(
        self,
        feed: str | None = None,
        processed: DataFrame | None = None,
        by_folder: bool = False,
        min_tasks: int = 0,
    ) -> DataFrame:
        return _bodies_to_blocks(
            filter_raw_csv_files(self.files, feed, processed), by_folder, min_tasks
        )


@dataclass(frozen=True)
class DirectoryFileStore:
    """A file store backed by a directory tree. Spark skips empty files, so their ``modified_at`` is null.

    Paths relative to ``root`` are prefixed with ``mount``, so any folder can serve as a feed's raw data.
    """

    spark: SparkSession
    root: str
    mount: str = ""

    def listing(self) -> DataFrame:
        return self._files(self.root).select("file_path", "modified_at")

    def headers(self) -> DataFrame:
        return (
            self.blocks()
            .filter("first_row = 1 AND size(header) > 0")
            .select("file_path", "header")
        )

    def text_tasks(self) -> int:
        folder = self._raw_folder()
        if not exists(self.spark, folder):
            return 0
        options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv"}
        scan = self.spark.read.load(escape_pattern(folder), "binaryFile", **options)
        return estimate_input_bytes(scan) // TASK_TEXT_BYTES.get(self.spark)

    def blocks(
        self,
        feed: str | None = None,
        processed: DataFrame | None = None,
        by_folder: bool = False,
        min_tasks: int = 0,
    ) -> DataFrame:
        files = filter_raw_csv_files(
            self._files(self._raw_folder(feed)), feed, processed
        )
        return self._read(
            files.withColumn("scanned", parent_folder("uri")), by_folder, min_tasks
        )

    def arrivals(self) -> DataFrame:
        """Stream raw file metadata, emitting each file once on arrival regardless of its age."""
        options = {
            "recursiveFileLookup": True,
            "pathGlobFilter": "*.csv",
            "maxFileAge": _MAX_FILE_AGE,
        }
        files = self.spark.readStream.load(
            self._raw_folder(), "binaryFile", _BINARY_FILE_SCHEMA, **options
        )
        return self._described(files)

    def blocks_of(self, new_files: DataFrame) -> DataFrame:
        """Read the files in one micro-batch of :meth:`arrivals` as blocks."""
        return self._read(
            filter_raw_csv_files(new_files).withColumn("scanned", F.col("uri")),
            by_folder=False,
        )

    def _raw_folder(self, feed: str | None = None) -> str:
        return self.root if self.mount else f"{self.root}/{RAW}/{feed or ''}"

    def _with_path(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "file_path",
            F.concat(F.lit(self.mount), relative_path(self.spark, self.root, "uri")),
        )

    def _described(self, scan: DataFrame) -> DataFrame:
        files = scan.selectExpr(
            "_metadata.file_path AS uri", "modificationTime AS modified_at", "length"
        )
        return self._with_path(files)

    def _files(self, folder: str) -> DataFrame:
        if not exists(self.spark, folder):
            return empty_frame(
                self.spark,
                "uri string, file_path string, modified_at timestamp, length bigint",
            )
        scan = self.spark.read.load(
            escape_pattern(folder), "binaryFile", recursiveFileLookup=True
        )
        return enrich(
            self._with_path(list_file_uris(self.spark, folder)),
            self._described(scan).drop("uri"),
            ["file_path"],
        )

    def _read(self, files: DataFrame, by_folder: bool, min_tasks: int = 0) -> DataFrame:
        """Read ``files`` as blocks. Only the ``scanned`` paths are collected, because Spark readers need a list."""
        files, size_limit = materialize(files), WHOLE_FILE_BYTES.get(self.spark)
        sizes = (
            files.filter("length > 0")
            .groupBy("scanned")
            .agg(F.min("length"), F.max("length"))
            .collect()
        )

        def join_file_listing(df: DataFrame) -> DataFrame:
            return (
                self._with_path(df)
                .drop("uri")
                .join(files.select(*_FILE_COLUMNS), "file_path")
            )

        bodies = [
            files.filter("coalesce(length, 0) = 0").select(
                *_FILE_COLUMNS, F.lit("").alias("body")
            )
        ]
        large_blocks = []
        if small_paths := [
            uri_to_literal_path(uri)
            for uri, min_size, _ in sizes
            if min_size <= size_limit
        ]:
            scan = self.spark.read.load(
                small_paths,
                "binaryFile",
                recursiveFileLookup=True,
                pathGlobFilter="*.csv",
            )
            small_files = scan.filter(f"length <= {size_limit}").selectExpr(
                "_metadata.file_path AS uri", "string(content) AS body"
            )
            bodies.append(join_file_listing(small_files))
        if large_paths := [
            uri_to_literal_path(uri)
            for uri, _, max_size in sizes
            if max_size > size_limit
        ]:
            lines = scan_lines(
                self.spark, large_paths, F.col("_metadata.file_size") > size_limit
            )
            large_blocks.append(
                _repartition_blocks(
                    join_file_listing(_lines_to_blocks(lines)), by_folder, min_tasks
                )
            )
        return union_feeds(
            [
                _bodies_to_blocks(union_feeds(bodies), by_folder, min_tasks),
                *large_blocks,
            ]
        )


def _lines_to_blocks(lines: DataFrame) -> DataFrame:
    """Group lines read from input splits into blocks, keeping the file ``uri``."""
    spark = lines.sparkSession
    records = materialize(parse_single_line_records(lines))
    irregular_files = records.filter("irregular").select("uri").distinct()
    if reparse_paths := [
        uri_to_literal_path(uri) for (uri,) in irregular_files.collect()
    ]:
        records = union_feeds(
            [
                records.join(irregular_files, "uri", "left_anti"),
                parse_multiline_records(scan_lines(spark, reparse_paths)),
            ]
        )
    rows_per_block = F.expr(
        f"greatest(1, {BLOCK_BYTES.get(spark)} div (octet_length(header) + 1))"
    )
    splits = summarize_splits_with_headers(records)
    # Assign the header (row 0) to the first block so that a header-only file still produces a block.
    blocks = (
        records.join(
            splits.select(*SPLIT_KEY, "shift", rows_per_block.alias("step")), SPLIT_KEY
        )
        .withColumn("row_no", F.expr("place + shift"))
        .groupBy(
            "uri",
            F.expr("greatest(row_no - 1, 0) div step * step + 1").alias("first_row"),
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(row_no, record)) FILTER (WHERE row_no > 0)).record AS lines"
            )
        )
    )
    return blocks.join(
        splits.select("uri", "header")
        .distinct()
        .withColumn("header", csv_fields("header")),
        "uri",
    )


def open_store(spark: SparkSession, root: str, feed: str = "") -> FileStore:
    """Open the store for one or all feeds, preferring the raw folder under ``root`` over the archived file table."""
    if exists(spark, get_table_path(root, "lake_files")) and not exists(
        spark, f"{root}/{RAW}/{feed}"
    ):
        return TableFileStore(load_table(spark, root, "lake_files"))
    return DirectoryFileStore(spark, root)


def block_rows(blocks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode blocks into one row per data line, with its ``row_no`` and a string array of ``cells``.

    With ``keep_empty``, a file with no data produces one row in which both are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    lines = blocks.select(
        *[name for name in blocks.columns if name != "lines"], explode("lines")
    )
    numbered = lines.withColumns(
        {"row_no": F.expr("first_row + pos"), "cells": csv_fields("col")}
    )
    return numbered.drop("first_row", "pos", "col")
