"""Incremental loading for all feed jobs: find pending batches, publish them, mark them finished, register tables.

A batch is any folder that directly contains files, regardless of its name. Pending batches are processed
together in one Spark plan, separated by batch key, and overwrite their previous output. A failed
batch is recorded with its reason and stays pending; it never blocks the others.
"""

from __future__ import annotations

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import cached, run_concurrently, small_frame
from monthwise.functions.dates import extract_date_from_name
from monthwise.functions.text import path_key, route_by_path
from monthwise.operators.columns import union_feeds
from monthwise.operators.filters import exclude_values
from monthwise.operators.skew import repartition_in_order
from monthwise.settings import BATCHES_PER_PLAN
from monthwise.sources.csv_splits import scan_lines
from monthwise.sources.lake import Lake, Layer, WideLayer
from monthwise.sources.ledger import REJECTED, WAITING
from monthwise.sources.typed_csv import (
    CsvReadResult,
    CsvSchema,
    read_files,
    with_folder,
    write_batches,
    write_table,
)
from monthwise.storage import escape_pattern, list_file_uris

# Columns that identify the batch of each row in a layer: the full folder name and the key derived from it.
BATCH_COLUMNS = "folder string, delivery string"

_PROBLEM_SCHEMA = "batch int, status string, source string, reason string"


class Job(ABC):
    """Base job that loads a feed's raw deliveries into ``layers``. The last layer is the transformed layer."""

    name: str
    feed: str
    layers: tuple[Layer | WideLayer, ...]
    time_column: str

    # Metadata columns of the transformed layer that are excluded from the job's result.
    bookkeeping = ("folder", "delivery")

    def land(self, lake: Lake) -> None:
        """Export an archived feed as raw files, for jobs that read raw files."""

    @abstractmethod
    def load(self, lake: Lake) -> None:
        """Write the layers for all pending batches."""

    def run(self, lake: Lake, land: bool = True) -> None:
        """Update and register the layers. Nothing is written if no batches are pending."""
        if land:
            self.land(lake)
        self.load(lake)
        self.register(lake)

    def reload(self, lake: Lake, folders: Sequence[str]) -> None:
        """Mark ``folders`` as pending, even if finished, and rerun the job on the current raw files."""
        self._reopen(lake, folders)
        self.run(lake, land=False)

    def _reopen(self, lake: Lake, folders: Sequence[str]) -> None:
        lake.ledger(self.name).reopen(
            small_frame(lake.spark, [(folder,) for folder in folders], "batch string")
        )

    def register(self, lake: Lake) -> None:
        """Register the job's layers so they can be queried by table name."""
        run_concurrently(
            lake.spark, *[partial(lake.register, layer) for layer in self.layers]
        )

    def stored(self, lake: Lake) -> DataFrame:
        """Read the transformed layer by its table name."""
        return lake.table(self.layers[-1])

    def result(self, lake: Lake) -> DataFrame:
        """Return the transformed layer without its metadata columns."""
        return self.stored(lake).drop(*self.bookkeeping)

    def run_afresh(self, spark: SparkSession, input_root: str) -> DataFrame:
        """Run a full load into an empty scratch lake and return the result."""
        lake = Lake.scratch(spark, input_root)
        self.run(lake)
        return self.result(lake)

    def unfinished_rows(self, lake: Lake, table: str) -> DataFrame:
        """Return an archived table's rows from unfinished batches, which the ledger tracks as ``batch=<day>``."""
        landed_df = (
            lake.ledger(self.name).finished().filter("startswith(batch, 'batch=')")
        )
        finished_dates = list_batch_dates(
            landed_df.select(extract_date_from_name("batch").alias("batch")).dropna()
        )
        return exclude_values(
            lake.input_table(table, required=False), "batch", finished_dates
        )


def list_batch_dates(df: DataFrame) -> list[dt.date]:
    """Return a feed table's batch dates, oldest first. There is at most one batch per calendar day."""
    return sorted(row.batch for row in df.select("batch").distinct().collect())


def to_problem_entries(
    df: DataFrame, status: str, batch: str = "batch", source: str = "file_name"
) -> DataFrame:
    """Convert rows with a ``reason`` column to ledger entries. ``batch`` and ``source`` are SQL expressions."""
    return df.selectExpr(
        f"{batch} AS batch",
        f"'{status}' AS status",
        f"string({source}) AS source",
        "reason",
    )


def with_delivery_key(df: DataFrame) -> DataFrame:
    """Add ``delivery``, a short key derived from ``folder`` that is safe to use as a partition value."""
    return df.withColumn("delivery", path_key("folder"))


@dataclass(frozen=True)
class Batches:
    """The folders processed by one Spark plan. Within the plan, the ``batch`` column holds the folder index."""

    spark: SparkSession
    folders: Sequence[str]

    def numbered(self) -> DataFrame:
        """Return the ``batch`` index and ``folder`` of each batch."""
        return small_frame(
            self.spark, enumerate(self.folders), "batch int, folder string"
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``folder`` and ``delivery`` for storage, and replace ``batch`` with the date in the folder name."""
        folders_df = with_delivery_key(self.numbered()).withColumn(
            "_day", extract_date_from_name("folder")
        )
        # Broadcast: the folder count per plan is bounded, and a shuffle would send each batch to a single task.
        return (
            df.join(F.broadcast(folders_df), "batch")
            .withColumn("batch", F.col("_day"))
            .drop("_day")
        )


class PendingBatchesJob(Job):
    """A job whose batches are the folders under its feed's root, at any depth."""

    # Glob pattern for the files that identify a folder as a batch.
    file_pattern = "*.csv"

    @abstractmethod
    def load_batches(self, lake: Lake, batches: Batches) -> DataFrame:
        """Write the layers for ``batches``. Return ledger entries, by batch index, for those that stay pending."""

    def delivered_folders(self, lake: Lake) -> DataFrame:
        """Return the ``folder`` of every delivered file, using only the file listing."""
        root = lake.raw_folder(self.feed)
        return with_folder(
            list_file_uris(lake.spark, root, pattern=self.file_pattern), root
        ).select("folder")

    def load(self, lake: Lake, skipped: DataFrame | None = None) -> None:
        """Write the layers for all pending batches, except those in the ``skipped`` ledger entries."""
        ledger, run_no = lake.ledger(self.name), None
        for batches in self._pending(lake, skipped):
            run_no = run_no or ledger.open_run()
            folders_df = batches.numbered()
            with lake.replacing(self.layers, with_delivery_key(folders_df)):
                problems_df = self.load_batches(lake, batches).join(folders_df, "batch")
            entries_df = problems_df.selectExpr(
                "folder AS batch", "status", "source", "reason"
            )
            ledger.close_run(
                run_no, folders_df.selectExpr("folder AS batch"), entries_df
            )

    def reload(self, lake: Lake, folders: Sequence[str]) -> None:
        """Like :meth:`Job.reload`, but other batches left pending by the last run keep their output and reasons."""
        ledger = lake.ledger(self.name)
        other_problems_df = exclude_values(ledger.problems(), "batch", folders)
        self._reopen(lake, folders)
        self.load(lake, skipped=other_problems_df)
        ledger.carry_over(other_problems_df)
        self.register(lake)

    def _pending(self, lake: Lake, skipped: DataFrame | None) -> Iterator[Batches]:
        finished_df = lake.ledger(self.name).finished()
        excluded_df = (
            finished_df if skipped is None else finished_df.unionByName(skipped)
        ).selectExpr("batch AS folder")
        pending_rows = (
            self.delivered_folders(lake)
            .distinct()
            .join(excluded_df, "folder", "left_anti")
            .toLocalIterator()
        )
        for rows in batched(pending_rows, BATCHES_PER_PLAN.get(lake.spark)):
            yield Batches(lake.spark, sorted(row.folder for row in rows))


@dataclass(frozen=True)
class RawInput:
    """One input of a batch: the files whose name contains ``marker``. ``table`` is its archive table name."""

    table: str
    schema: CsvSchema
    marker: str = ""


class RawCsvJob(Job):
    """A job that reads CSV files with a header row and a declared schema."""

    inputs: tuple[RawInput, ...]

    def land(self, lake: Lake) -> None:
        if lake.is_delivered(self.feed):
            return
        root = lake.raw_folder(self.feed)
        tables = {spec.table for spec in self.inputs if lake.is_archived(spec.table)}
        run_concurrently(
            lake.spark,
            *[
                partial(self.write_raw, table, self.unfinished_rows(lake, table), root)
                for table in tables
            ],
        )

    def write_raw(self, table: str, df: DataFrame, root: str) -> None:
        """Write rows from an archived ``table`` to ``batch=<day>`` folders under ``root``."""
        markers = [
            spec.marker for spec in self.inputs if spec.marker and spec.table == table
        ]
        if "file_name" in df.columns:
            # Archived rows are unordered, so without repartitioning every task would write a part of every file.
            write_batches(
                repartition_in_order(df, "batch", "file_name", F.xxhash64(*df.columns)),
                root,
                markers,
            )
        elif markers:
            write_table(
                df.withColumn("file", F.lit(markers[0])), root, "csv", ["batch", "file"]
            )
        else:
            write_batches(df, root)


class BatchJob(RawCsvJob, PendingBatchesJob):
    """A job that transforms each batch of CSV files independently, once the batch has rows for every input."""

    @abstractmethod
    def publish(
        self, lake: Lake, batches: Batches, *input_dfs: DataFrame
    ) -> DataFrame | None:
        """Write the layers from one DataFrame per input. Return ledger entries for batches that stay pending."""

    def load_batches(self, lake: Lake, batches: Batches) -> DataFrame:
        results = run_concurrently(
            lake.spark,
            *[partial(self._read, lake, batches, spec) for spec in self.inputs],
        )
        problems = self._check(results, batches)
        blocked_ids = {batch for batch, *_ in problems}
        entries_df = small_frame(lake.spark, problems, _PROBLEM_SCHEMA)
        if len(blocked_ids) < len(batches.folders):
            publish_problems_df = self.publish(
                lake,
                batches,
                *[
                    exclude_values(result.rows, "batch", blocked_ids)
                    for result in results
                ],
            )
            entries_df = (
                entries_df
                if publish_problems_df is None
                else entries_df.unionByName(
                    exclude_values(publish_problems_df, "batch", blocked_ids)
                )
            )
        return entries_df

    def _read(
        self, lake: Lake, batches: Batches, input_spec: RawInput
    ) -> CsvReadResult:
        """Read one input's files. Each file is routed to the first matching input; unmatched files are skipped."""
        root = lake.raw_folder(self.feed)
        routes = {spec.marker: spec.marker for spec in self.inputs}

        def select_files(files_df: DataFrame) -> DataFrame:
            return files_df.filter(
                route_by_path("file_name", routes) == input_spec.marker
            ).join(batches.numbered(), "folder")

        paths = [escape_pattern(f"{root}/{folder}") for folder in batches.folders]
        path_filter = (
            F.col("_metadata.file_path").contains(input_spec.marker)
            if input_spec.marker
            else None
        )
        return read_files(
            scan_lines(lake.spark, paths, path_filter),
            root,
            input_spec.schema,
            select_files,
        )

    def _check(self, results: Sequence[CsvReadResult], batches: Batches) -> list[tuple]:
        """Return each batch's problems: its first file error if it has one, otherwise any missing inputs."""
        check_dfs = [
            result.filled_batches.withColumn("input_no", F.lit(i))
            for i, result in enumerate(results)
        ]
        check_dfs += [
            result.faults.selectExpr("batch", "struct(source, reason) AS fault")
            for result in results
        ]
        summary_df = (
            union_feeds(check_dfs)
            .groupBy("batch")
            .agg(F.collect_set("input_no"), F.min("fault"))
        )
        summary_by_batch = {
            batch: (present_inputs, error)
            for batch, present_inputs, error in summary_df.collect()
        }
        problems = []
        for batch in range(len(batches.folders)):
            present_inputs, error = summary_by_batch.get(batch, ([], None))
            missing_inputs = [
                spec.marker or self.feed
                for i, spec in enumerate(self.inputs)
                if i not in present_inputs
            ]
            waiting_entries = [
                (batch, WAITING, None, f"no {name} rows") for name in missing_inputs
            ]
            problems += [(batch, REJECTED, *error)] if error else waiting_entries
        return problems


class FolderJob(Job):
    """A job that loads folders of series files with per-file headers. The ledger tracks folders by full path."""

    bookkeeping = ("delivery",)

    # Whether to assign a folder's small files to one task. Reduces output files, but needs a scan to balance ranges.
    by_folder = True

    @abstractmethod
    def publish(self, lake: Lake, blocks_df: DataFrame) -> DataFrame:
        """Write the layers from the pending folders' blocks. Return ledger entries for folders that stay pending."""

    def load(self, lake: Lake) -> None:
        ledger = lake.ledger(self.name)
        finished_df = ledger.finished().selectExpr("batch AS folder")
        with cached(
            lake.file_store(self.feed).blocks(
                self.feed, finished_df, by_folder=self.by_folder
            )
        ) as blocks_df:
            if not blocks_df.count():
                return
            run_no = ledger.open_run()
            folders_df = blocks_df.select("folder").distinct()
            with lake.replacing(self.layers, with_delivery_key(folders_df)):
                problems_df = self.publish(lake, blocks_df)
            ledger.close_run(
                run_no, folders_df.selectExpr("folder AS batch"), problems_df
            )
