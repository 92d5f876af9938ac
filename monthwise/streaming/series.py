"""Incremental ingestion of series files, including late arrivals in already processed directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthwise.plans.series.cells import parse_file_cells
from monthwise.sources.file_store import DirectoryFileStore, TableFileStore
from monthwise.sources.tables import load_table
from monthwise.sources.typed_csv import write_table
from monthwise.storage import create_output_folder
from monthwise.streaming.runner import StreamJob

_CELL_COLUMNS = "file_path string, row_no bigint, column_no int, feed string, series_code string, obs_date date, amount double"


class FileIngestStream(StreamJob):
    """Stateless job that appends the cells of each incoming raw file to a long-format table exactly once.

    Each input row holds a file and its ``body``. To ingest from a directory, see :class:`DirectoryIngestStream`.
    """

    def writer(self, files: DataFrame) -> DataStreamWriter:
        cells = parse_file_cells(TableFileStore(files).blocks())
        return cells.writeStream.format("parquet").option(
            "path", f"{self.folder}/cells"
        )

    def result(self) -> DataFrame:
        return self.appended_rows("cells", _CELL_COLUMNS)


class DirectoryIngestStream(StreamJob):
    """Like :class:`FileIngestStream`, but for a directory store's ``arrivals()``. Large files are read in splits."""

    def __init__(
        self, spark: SparkSession, folder: str, file_store: DirectoryFileStore
    ) -> None:
        super().__init__(spark, folder)
        self.tree = file_store

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return files.writeStream.foreachBatch(self._absorb)

    def _absorb(self, files: DataFrame, epoch: int) -> None:
        cells = parse_file_cells(self.tree.blocks_of(files)).withColumn(
            "epoch", F.lit(epoch)
        )
        write_table(cells, f"{self.folder}/cells", "parquet", ["epoch"])

    def result(self) -> DataFrame:
        return self.appended_rows("cells", _CELL_COLUMNS).drop("epoch")


def summarize_series_coverage(cells: DataFrame) -> DataFrame:
    """Return the file, cell and non-null value counts and the date range for each feed and series."""
    return cells.groupBy("feed", "series_code").agg(
        F.expr("count(DISTINCT file_path) AS n_files"),
        F.expr("count(*) AS n_cells"),
        F.expr("count(amount) AS n_amounts"),
        F.expr("min(obs_date) AS first_date"),
        F.expr("max(obs_date) AS last_date"),
    )


def stream_raw_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all raw files and return a coverage summary for each series."""
    job = FileIngestStream(spark, create_output_folder(spark, "stream"))
    return summarize_series_coverage(
        job.backfill(load_table(spark, tables_dir, "lake_files"))
    )
