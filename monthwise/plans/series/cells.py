"""Parse file store blocks into dated rows and typed cells, and validate file structure."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.dates import try_quarter_end
from monthwise.functions.numbers import parse_decimal
from monthwise.functions.text import path_segment
from monthwise.operators.skew import has_hot_key
from monthwise.operators.windows import with_lag
from monthwise.sources.file_store import (
    FileStore,
    block_rows,
    open_store,
    filter_raw_csv_files,
)
from monthwise.storage import create_output_folder

DateParser = Callable[[str], Column]


def parse_dated_rows(
    blocks_df: DataFrame,
    date_header: str | None = None,
    date_parser: DateParser = try_quarter_end,
    keep_empty: bool = False,
) -> DataFrame:
    """Return data rows with ``date_no`` (1-based date column index, or 0 if absent), ``date_text`` and ``obs_date``.

    If ``date_header`` is omitted, the first column named ``date`` (case-insensitive) is used.
    """
    headers = (
        F.col("header")
        if date_header
        else F.transform("header", lambda name: F.lower(name))
    )
    indexed_df = blocks_df.withColumn(
        "date_no", F.array_position(headers, date_header or "date").cast("int")
    )
    rows_df = block_rows(indexed_df, keep_empty).withColumn(
        "date_text", F.expr("get(cells, date_no - 1)")
    )
    return rows_df.withColumn("obs_date", date_parser("date_text"))


def unpivot_rows(df: DataFrame, dated_only: bool = True) -> DataFrame:
    """Unpivot to one row per data row and series column, with ``column_no``, ``series_code`` and ``amount``.

    Missing cells in short rows are null, and extra cells in long rows are ignored.
    """
    # Parse inside the generator, because a downstream filter would re-evaluate any parsing done after it.
    pairs = F.arrays_zip("header", F.transform("cells", parse_decimal).alias("amount"))
    if dated_only:
        pairs = F.when(F.isnotnull("obs_date"), pairs)
    id_cols = [name for name in df.columns if name not in ("header", "cells")]
    cells_df = df.select(*id_cols, F.posexplode(pairs)).filter(
        "pos + 1 != date_no AND col.header IS NOT NULL"
    )
    return cells_df.selectExpr(
        *id_cols, "pos + 1 AS column_no", "col.header AS series_code", "col.amount"
    )


def parse_file_cells(blocks_df: DataFrame) -> DataFrame:
    """Parse all files into one long-format table, dropping rows without a parseable date."""
    cells_df = unpivot_rows(
        parse_dated_rows(blocks_df.withColumn("feed", path_segment("file_path", 2)))
    )
    return cells_df.select(
        "file_path", "row_no", "column_no", "feed", "series_code", "obs_date", "amount"
    )


def find_quarantined_records(blocks_df: DataFrame) -> DataFrame:
    """Return records dropped by :func:`parse_file_cells`, with a ``reason``. ``row_no`` is null for whole files."""
    reason_expr = """CASE
        WHEN date_no = 0 THEN IF(row_no > 1, NULL, IF(size(header) = 0, 'empty file', 'no date column'))
        WHEN row_no IS NULL OR obs_date IS NOT NULL THEN NULL
        WHEN coalesce(date_text, '') = '' THEN 'empty date'
        ELSE 'unreadable date: ' || date_text
    END"""
    return parse_dated_rows(blocks_df, keep_empty=True).selectExpr(
        "file_path",
        "IF(date_no = 0, NULL, row_no) AS row_no",
        f"explode(array_compact(array({reason_expr}))) AS reason",
    )


def load_cells(store: FileStore, quarantine_path: str) -> DataFrame:
    """Load the cells of all raw files, writing rejected records as Parquet to a new folder at ``quarantine_path``."""
    blocks_df = store.blocks()
    find_quarantined_records(blocks_df).write.parquet(quarantine_path)
    return parse_file_cells(blocks_df)


def validate_files(store: FileStore) -> DataFrame:
    """Count the columns, rows, ragged rows, invalid and duplicate dates, and missing values in each raw file."""

    def is_amount(cell: Column, index: Column) -> Column:
        return (index + 1 != F.col("date_no")) & parse_decimal(cell).isNotNull()

    numeric_cells = F.filter(F.expr("slice(cells, 1, size(header))"), is_amount)
    row_checks_df = parse_dated_rows(store.blocks(), keep_empty=True).select(
        "file_path",
        F.expr("date_no > 0 AS has_date"),
        F.expr("size(header) AS n_columns"),
        F.expr("row_no IS NOT NULL AS is_row"),
        F.expr("size(cells) != size(header) AS is_ragged"),
        "obs_date",
        (F.expr("size(header) - int(date_no > 0)") - F.size(numeric_cells)).alias(
            "missing"
        ),
    )
    return row_checks_df.groupBy("file_path", "has_date", "n_columns").agg(
        F.expr("count_if(is_row) AS n_rows"),
        F.expr("count_if(is_row AND is_ragged) AS n_ragged"),
        F.expr("count_if(is_row AND has_date AND obs_date IS NULL) AS n_bad_dates"),
        # collect_set is safe here because the number of distinct calendar dates is bounded.
        F.expr("count(obs_date) - size(collect_set(obs_date)) AS n_repeated_dates"),
        F.expr("sum(IF(is_row, missing, 0)) AS n_missing"),
    )


def detect_header_drift(store: FileStore) -> DataFrame:
    """Return the columns ``added`` or ``removed`` between consecutive deliveries of the same feed and file name."""
    key_exprs = {
        "feed": path_segment("file_path", 2),
        "name": path_segment("file_path", -1),
    }
    is_skewed = has_hot_key(
        filter_raw_csv_files(store.listing()).withColumns(key_exprs), list(key_exprs)
    )
    lag_cols = {"previous_path": "file_path", "previous_header": "header"}
    versions_df = with_lag(
        store.headers().withColumns(key_exprs),
        list(key_exprs),
        ["file_path"],
        lag_cols,
        is_skewed,
    )
    changes_df = versions_df.filter("previous_path IS NOT NULL").selectExpr(
        "file_path",
        "previous_path",
        """stack(2, 'added', array_except(header, previous_header), 'removed', array_except(previous_header, header))
            AS (change_kind, names)""",
    )
    return changes_df.selectExpr(
        "file_path", "explode(names) AS column_name", "previous_path", "change_kind"
    )


def series_file_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Load all raw series files into one typed long-format table, quarantining bad rows instead of failing files."""
    return load_cells(
        open_store(spark, tables), f"{create_output_folder(spark, 'cells')}/quarantine"
    )


def series_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows and files quarantined when loading the raw series files, each with its reason."""
    return find_quarantined_records(open_store(spark, tables).blocks())


def raw_file_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Report the dimensions and data quality metrics of every raw series file."""
    return validate_files(open_store(spark, tables))


def series_header_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Report schema drift: columns added to or removed from a series file between consecutive deliveries."""
    return detect_header_drift(open_store(spark, tables))
