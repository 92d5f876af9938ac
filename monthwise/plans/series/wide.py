"""Publish each dated and quarterly file as a wide Parquet table with its own schema, including text columns."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import materialize, run_concurrently
from monthwise.functions.numbers import parse_decimal
from monthwise.functions.text import parent_folder, path_key
from monthwise.operators.columns import union_feeds
from monthwise.operators.joins import drop_matching
from monthwise.operators.skew import repartition_in_order
from monthwise.plans.incremental import FolderJob, to_problem_entries, with_delivery_key
from monthwise.plans.series.periodic import PERIODIC_JOBS, PeriodicSeriesJob
from monthwise.settings import get_task_count
from monthwise.sources.catalog import qualify_path
from monthwise.sources.file_store import CLEANED, TRANSFORMED
from monthwise.sources.lake import Lake, Layer
from monthwise.sources.ledger import REJECTED
from monthwise.sources.own_tables import read_per_source_tables, write_per_source_tables
from monthwise.sources.typed_csv import NULL_MARKERS

DATE_COLUMN = "Date"


def _build_index_layer(feed: str, layer: str, folder: str) -> Layer:
    schema = "file_path string, location string, part string, delivery string"
    return Layer(
        f"{feed}_{layer}_tables", f"{folder}/{feed}-wide/index", schema, "parquet"
    )


def infer_column_types(df: DataFrame) -> DataFrame:
    """Add each file's inferred schema (``columns``) and typed values (``numbers``, ``texts``) to its dated rows.

    A column is numeric if all its values in the file are decimals or null markers. The last
    column holds the source row number, and is named ``row_no`` unless the file already has that header.
    """

    def has_value(cell: Column) -> Column:
        return ~cell.isin(*NULL_MARKERS)

    cells = F.expr("transform(header, (name, place) -> get(cells, place))")
    text_indices = F.transform(
        cells, lambda cell, i: F.when(has_value(cell) & parse_decimal(cell).isNull(), i)
    )
    text_cells = df.select(
        "file_path", F.explode(F.array_compact(text_indices)).alias("place")
    )
    text_columns_by_file = materialize(
        text_cells.groupBy("file_path").agg(F.collect_set("place").alias("text_places"))
    )

    schema_expr = f"""array_append(
        transform(header, (name, place) -> CASE
            WHEN place + 1 = date_no THEN struct('{DATE_COLUMN}' AS name, 'date' AS kind)
            ELSE struct(name AS name, IF(array_contains(text_places, place), 'text', 'number') AS kind) END),
        struct(
            'row_no' || IF(exists(header, name -> lower(name) = 'row_no'), '_' || md5(file_path), '') AS name,
            'row' AS kind))"""
    typed = df.join(text_columns_by_file, "file_path", "left").withColumn(
        "columns", F.expr(schema_expr)
    )
    texts = F.zip_with(
        cells,
        "columns",
        lambda cell, field: F.when((field["kind"] == "text") & has_value(cell), cell),
    )
    return typed.withColumns(
        {"numbers": F.transform(cells, parse_decimal), "texts": texts}
    )


class WideTablesJob(FolderJob):
    """Publish two tables per file accepted by a periodic job: one with full dates and one sorted by month.

    Every run writes tables to new folders. The job's layers are indexes that point to each file's
    current table, so a file's tables are replaced atomically. Previous versions remain on disk.
    """

    time_column = "month_start"

    def __init__(self, cells: PeriodicSeriesJob) -> None:
        self.cells = cells
        self.feed = cells.feed
        self.name = f"{self.feed}_wide_tables"
        self.layers = (
            _build_index_layer(self.feed, "cleaned", CLEANED),
            _build_index_layer(self.feed, "transformed", TRANSFORMED),
        )

    def publish(self, lake: Lake, blocks: DataFrame) -> DataFrame:
        rejected = self.cells.rejected_files(blocks)
        if self.cells.date_header != DATE_COLUMN:
            name_conflicts = (
                blocks.filter(F.array_contains("header", DATE_COLUMN))
                .select("folder", "file_path")
                .distinct()
            )
            name_conflicts = drop_matching(
                name_conflicts, rejected.select("file_path"), ["file_path"]
            )
            rejected = rejected.unionByName(
                name_conflicts.withColumn(
                    "reason", F.lit(f"a series is called {DATE_COLUMN}")
                )
            )
        rejected = materialize(rejected)
        typed = infer_column_types(self.cells.accepted_rows(blocks, rejected))
        typed = materialize(
            typed.select(
                "file_path",
                "row_no",
                "obs_date",
                "month_start",
                "columns",
                "numbers",
                "texts",
            )
        )
        run_concurrently(
            lake.spark,
            partial(
                self._write,
                lake,
                self.layers[0],
                typed.withColumn("day", F.col("obs_date")),
                [],
            ),
            partial(
                self._write,
                lake,
                self.layers[1],
                typed.withColumn("day", F.col("month_start")),
                ["day"],
            ),
        )
        return to_problem_entries(
            rejected, REJECTED, batch="folder", source="file_path"
        )

    def _write(
        self, lake: Lake, index_layer: Layer, df: DataFrame, sort_by: list[str]
    ) -> None:
        folder = qualify_path(
            lake.spark,
            lake.path(
                f"{index_layer.folder.removesuffix('/index')}/tables/{uuid.uuid4().hex}"
            ),
        )
        order_by = ["file_path", *map(F.asc_nulls_last, sort_by), "row_no"]
        location = F.concat(F.lit(f"{folder}/"), path_key("file_path")).alias(
            "location"
        )
        ordered = repartition_in_order(df, *order_by).sortWithinPartitions(*order_by)
        source = F.col("file_path").alias("source")
        output = ordered.select(
            source, location, "columns", "day", "row_no", "numbers", "texts"
        )
        part_files = write_per_source_tables(output).withColumns(
            {"file_path": F.col("source"), "folder": parent_folder("source")}
        )
        lake.write(index_layer, with_delivery_key(part_files))

    def result(self, lake: Lake) -> DataFrame:
        """Return the transformed tables in long format, with one row per cell outside the date column."""
        part_files = (
            self.stored(lake)
            .withColumnRenamed("file_path", "source")
            .repartition(get_task_count(lake.spark), "part")
        )
        return read_per_source_tables(part_files).selectExpr(
            "source AS file_path",
            "row_no",
            "column_no",
            "column_name",
            "day AS month_start",
            "is_text",
            "amount",
            "text AS cell_text",
        )


WIDE_TABLE_JOBS = tuple(map(WideTablesJob, PERIODIC_JOBS))


def periodic_wide_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each dated and quarterly file as a wide Parquet table, then read the tables back in long format."""
    lake = Lake.scratch(spark, tables)
    run_concurrently(spark, *[partial(job.run, lake) for job in WIDE_TABLE_JOBS])
    return union_feeds([job.result(lake) for job in WIDE_TABLE_JOBS])
