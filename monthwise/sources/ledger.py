"""Track which batches a job has processed and why others are still pending."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import empty_frame
from monthwise.operators.columns import select_or_null
from monthwise.operators.filters import keep_values
from monthwise.storage import list_child_names, exists, make_folder

DONE = "done"
ADOPTED = "adopted"
REJECTED = "rejected"
WAITING = "waiting"
REOPENED = "reopened"

# ``batch`` is the batch folder; ``source`` is the file that caused the issue, if any.
ENTRY_SCHEMA = "batch string, status string, source string, reason string"

_RUN_PREFIX = "run_no="


@dataclass(frozen=True)
class Ledger:
    """A log of batch statuses, stored as a Parquet table partitioned by run.

    A run writes its entries only after all its outputs. An interrupted run records no entries,
    so the next run reprocesses the same batches and overwrites any partial output. Concurrent runs
    of the same job are not supported.
    """

    spark: SparkSession
    path: str

    def entries(self) -> DataFrame:
        """Return the entries of all runs, each with its ``run_no``."""
        schema = f"{ENTRY_SCHEMA}, run_no int"
        if not exists(self.spark, self.path):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path)

    def finished(self) -> DataFrame:
        """Return the entries of done or adopted batches that have not since been reopened."""
        entries = self.entries()
        reopened = keep_values(entries, "status", [REOPENED]).selectExpr(
            "batch AS reopened", "run_no AS reopened_in"
        )
        is_reopened = F.expr("batch = reopened AND run_no < reopened_in")
        return keep_values(entries, "status", [DONE, ADOPTED]).join(
            reopened, is_reopened, "left_anti"
        )

    def last_run(self) -> int:
        """Return the number of the latest run that had work to do, completed or not, or 0 if there is none."""
        run_folders = [
            name
            for name in list_child_names(self.spark, self.path)
            if name.startswith(_RUN_PREFIX)
        ]
        return max(
            (int(name.removeprefix(_RUN_PREFIX)) for name in run_folders), default=0
        )

    def problems(self) -> DataFrame:
        """Return the rejected and waiting entries of the latest run."""
        return keep_values(self.entries(), "status", [REJECTED, WAITING]).filter(
            f"run_no = {self.last_run()}"
        )

    def open_run(self) -> int:
        """Allocate and return the next run number."""
        run_no = self.last_run() + 1
        make_folder(self.spark, f"{self.path}/{_RUN_PREFIX}{run_no}")
        return run_no

    def close_run(
        self, run_no: int, batches: DataFrame, problems: DataFrame | None = None
    ) -> None:
        """Record ``problems`` and mark the remaining ``batches`` as done."""
        problems = (
            empty_frame(self.spark, ENTRY_SCHEMA) if problems is None else problems
        )
        self._append(
            run_no, batches.join(problems, "batch", "left").fillna({"status": DONE})
        )

    def adopt(self, batches: DataFrame) -> None:
        """Backfill entries, as run 0, for batches that were processed before this ledger existed."""
        untracked_batches = batches.join(self.finished(), "batch", "left_anti")
        self._append(
            0,
            select_or_null(untracked_batches, ENTRY_SCHEMA).fillna({"status": ADOPTED}),
        )

    def reopen(self, batches: DataFrame) -> None:
        """Record a new run that resets ``batches`` to pending until a later run completes them."""
        self._append(
            self.open_run(),
            select_or_null(batches, ENTRY_SCHEMA).fillna({"status": REOPENED}),
        )

    def carry_over(self, problems: DataFrame) -> None:
        """Copy earlier ``problems`` into the latest run, for batches that it did not retry."""
        self._append(self.last_run(), select_or_null(problems, ENTRY_SCHEMA))

    def _append(self, run_no: int, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(f"{self.path}/{_RUN_PREFIX}{run_no}")
