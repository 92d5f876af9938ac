"""Write series as wide CSV tables, with a date column and one column per series.

Each table has different columns, so a ``pivot`` would need one Spark job per table and a list of all
its columns. Instead, the lines of all tables are rendered as text in a single plan. There is no limit
on the number of series per table. Large tables are split by date into *parts*, which each have the
full header and are written by different tasks.

The input has one row per series, with the arrays ``dates`` (identical within a table) and ``amounts``.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import cached
from monthwise.functions.csv_text import escape_csv_field, csv_fields, split_csv_records
from monthwise.functions.text import path_key, sql_text
from monthwise.operators.labels import assign_column_names
from monthwise.operators.reshape import chunk_series
from monthwise.operators.windows import number_rows
from monthwise.settings import HOT_GROUP_ROWS, PART_CELLS, TASK_CELLS, get_task_count
from monthwise.storage import make_folder

# Splitting a table adds shuffles, so one task may process up to this multiple of its target cell count.
_MAX_SHARDS = 8


class SheetLayout(NamedTuple):
    """``series`` with ``column_no`` and ``n_columns``, whether any table is too large for one task, and task count."""

    series: DataFrame
    crowded: bool
    tasks: int


@dataclass(frozen=True)
class WideSheets:
    """Defines a wide output: one table per ``scope``, with series columns sorted by ``order``.

    Column headers are the unmodified ``code`` values, or ``series_name`` if ``labelled`` is set.
    """

    scope: Sequence[str]
    code: str
    order: Sequence[str]
    date_header: str = "Date"
    labelled: bool = False

    def layout(self, series: DataFrame) -> SheetLayout:
        """Assign each series a column position. Outputs with the same scope and order can share the result."""
        spark = series.sparkSession
        sizes = series.groupBy(*self.scope).agg(F.expr("sum(size(dates)) AS cells"))
        ((max_cells, total_cells),) = sizes.agg(
            F.zeroifnull(F.max("cells")), F.zeroifnull(F.sum("cells"))
        ).collect()
        num_tasks = max(get_task_count(spark), total_cells // TASK_CELLS.get(spark))
        cells_per_task = min(
            total_cells // get_task_count(spark), _MAX_SHARDS * TASK_CELLS.get(spark)
        )
        is_skewed = max_cells > max(HOT_GROUP_ROWS.get(spark), cells_per_task)
        if not is_skewed:
            # Each table stays in one partition, so this is the only shuffle before the write.
            series = series.repartition(num_tasks, *self.scope)
        numbered = number_rows(
            series, self.scope, self.order, "column_no", "n_columns", split=is_skewed
        )
        return SheetLayout(numbered, is_skewed, num_tasks)

    def named(self, layout: SheetLayout) -> DataFrame:
        """Return the series with ``column_name`` added."""
        if self.labelled:
            return assign_column_names(
                layout.series,
                self.scope,
                self.code,
                self.date_header,
                split=layout.crowded,
            )
        return layout.series.withColumn("column_name", F.col(self.code))

    def write(
        self,
        layout: SheetLayout,
        path: str,
        replace_all: bool = False,
        copies: Mapping[str, WideSheets] | None = None,
    ) -> None:
        """Write one file per part, partitioned by scope and part number, overwriting any previous version.

        With ``replace_all``, everything else under ``path`` is removed. The files end in ``.txt`` because
        only Spark's text writer leaves pre-rendered CSV lines unchanged.

        ``copies`` maps additional paths to sheets that differ only in series headers. Values are rendered once.
        """
        outputs = {path: self, **(copies or {})}
        lines = self._lines(layout, outputs.values())
        with cached(lines, StorageLevel.DISK_ONLY) if copies else nullcontext():
            for index, output_path in enumerate(outputs):
                self._save(
                    lines.filter(f"header_no IS NULL OR header_no = {index}"),
                    output_path,
                    replace_all,
                )

    def _lines(self, layout: SheetLayout, outputs: Collection[WideSheets]) -> DataFrame:
        """Assemble each ``line`` from the :meth:`_pieces` fragments, with all lines of a part in one partition."""
        fragments = self._pieces(layout, outputs)
        if layout.crowded:
            fragments = fragments.repartition(layout.tasks, *self.scope, "part_no")
        first_field = f"coalesce(string(day), {sql_text(self.date_header)})"
        line_expr = f"concat_ws(',', {first_field}, sort_array(collect_list(struct(strip_no, text))).text) AS line"
        return fragments.groupBy(*self.scope, "part_no", "day", "header_no").agg(
            F.expr(line_expr)
        )

    def _save(self, lines: DataFrame, path: str, replace_all: bool) -> None:
        # Pass partition columns through a generator: the writer loses line order if one is a known constant.
        partition_values = F.struct(
            *[path_key(F.col(key).cast("string")).alias(key) for key in self.scope],
            "part_no",
        )
        (
            lines.select(F.inline(F.array(partition_values)), "day", "line")
            .sortWithinPartitions(*self.scope, "part_no", F.asc_nulls_first("day"))
            .drop("day")
            .write.partitionBy(*self.scope, "part_no")
            .mode("overwrite")
            .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
            .text(path)
        )

    def read_cells(self, spark: SparkSession, path: str, date_column: str) -> DataFrame:
        """Read each cell as scope partition keys, ``date_column``, ``column_no``, ``column_name`` and ``amount``."""
        make_folder(spark, path)
        parts = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
        keys = [
            F.regexp_extract("path", f".*/{key}=([^/]*)", 1).alias(key)
            for key in self.scope
        ]
        # Each step uses a generator so that it is evaluated once, however often the next step references it.
        records = parts.select(
            *keys,
            F.explode(
                F.array(split_csv_records(F.col("content").cast("string")))
            ).alias("records"),
        )
        with_header = records.withColumn(
            "header", F.explode(F.array(csv_fields(F.get("records", 0))))
        )
        cells_expr = "explode(transform(slice(records, 2, size(records)), line -> split(line, ','))) AS cells"
        lines = with_header.selectExpr(*self.scope, "header", cells_expr)
        cells = lines.selectExpr(
            *self.scope,
            f"date(cells[0]) AS {date_column}",
            "posexplode(arrays_zip(header, cells))",
        )
        select_exprs = [
            "pos AS column_no",
            "col.header AS column_name",
            "try_cast(col.cells AS double) AS amount",
        ]
        return cells.filter("pos > 0").selectExpr(
            *self.scope, date_column, *select_exprs
        )

    def _pieces(
        self, layout: SheetLayout, outputs: Collection[WideSheets]
    ) -> DataFrame:
        """Render a CSV ``text`` fragment for each chunk of columns and each ``day`` of each part.

        Each part also gets one header per output, with the output's index as ``header_no`` and a null ``day``.
        Numbers are cast to strings here, while a large table is still distributed across many tasks.
        """
        series = layout.series
        header_columns = [f"heading_{index}" for index in range(len(outputs))]
        for output, column in zip(outputs, header_columns, strict=True):
            series = output.named(layout._replace(series=series)).withColumn(
                column, escape_csv_field("column_name")
            )
        num_tasks = layout.tasks if layout.crowded else None
        chunks = chunk_series(
            series,
            [*self.scope, "n_columns"],
            "column_no",
            *header_columns,
            tasks=num_tasks,
        )
        rows_per_part = (
            f"greatest(1, {PART_CELLS.get(series.sparkSession)} div n_columns)"
        )
        header_exprs = [
            f"""transform(sequence(0, (size(dates) - 1) div {rows_per_part}), part -> struct(
                format_string('%05d', part) AS part_no,
                date(NULL) AS day,
                {index} AS header_no,
                array_join(strip.{column}, ',') AS text))"""
            for index, column in enumerate(header_columns)
        ]
        return chunks.filter("size(dates) > 0").selectExpr(
            *self.scope,
            "strip_no",
            f"""inline(concat(
                {", ".join(header_exprs)},
                transform(dates, (day, place) -> struct(
                    format_string('%05d', place div {rows_per_part}) AS part_no,
                    day AS day,
                    int(NULL) AS header_no,
                    array_join(transform(strip, one -> string(one.amounts[place])), ',', '') AS text))))""",
        )
