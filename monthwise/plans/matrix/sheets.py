"""Convert series-by-period sheets into time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.functions.csv_text import leaves_quote_open
from monthwise.functions.numbers import parse_number
from monthwise.functions.text import sql_text
from monthwise.operators.filters import exclude_values, require_values
from monthwise.operators.joins import enrich
from monthwise.operators.reshape import explode_series
from monthwise.operators.series_rows import (
    dedupe_series,
    drop_incomplete_series,
    drop_latest_period,
    profile_gaps,
    infer_sheet_layouts,
    skip_leading_series,
    transpose_matrix,
)
from monthwise.operators.windows import number_rows
from monthwise.sources.file_store import block_rows
from monthwise.sources.tables import load_table

SHEET_KEY = ("batch", "file_name")
SERIES_KEY = (*SHEET_KEY, "series_code")

# The supplier's headers for a row's code, series name and description. All other columns are periods.
LABEL_HEADERS = {
    "mnemonic": "Mnemonic",
    "new_mnemonic": "New Mnemonic",
    "short_label": "Short Label",
}

# Name of a row that repeats the period headers instead of containing series data.
HEADING_ROW = "Month_Starting_Date"

# A sheet's first complete series are excluded from its features, unless the file name contains the marker.
LEADING_SERIES_COUNT = 2
UNSCREENED_MARKER = "pricing and purchasing"


def find_malformed_sheets(blocks_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` and ``reason`` for each CSV sheet with no series name column or an unclosed quote."""
    name_header = LABEL_HEADERS["new_mnemonic"]
    reason = F.when(
        ~F.array_contains("header", name_header), f"missing column {name_header}"
    ).when(F.exists("lines", leaves_quote_open), "unclosed quote")
    return (
        blocks_df.groupBy(*SHEET_KEY, "file_path")
        .agg(F.min(reason).alias("reason"))
        .filter("reason IS NOT NULL")
    )


def read_sheets(blocks_df: DataFrame) -> DataFrame:
    """Parse CSV blocks with ``batch`` and ``file_name`` columns into the ``matrix_rows`` schema.

    Missing label columns are null. Line IDs increase across a batch's files in name order.
    """
    files_df = number_rows(
        blocks_df.select("batch", "file_path").distinct(),
        ["batch"],
        ["file_path"],
        "file_no",
    )
    label_exprs = [
        f"nullif(get(cells, int(array_position(header, {sql_text(header)})) - 1), '') AS {name}"
        for name, header in LABEL_HEADERS.items()
    ]
    cells = F.arrays_zip(
        F.col("header").alias("heading"),
        F.transform("cells", parse_number).alias("amount"),
    )
    period_cells = F.filter(
        cells, lambda cell: ~cell["heading"].isin(*LABEL_HEADERS.values())
    )
    rows_df = block_rows(
        enrich(blocks_df, files_df, ["batch", "file_path"])
    ).withColumn("periods", period_cells)
    return rows_df.selectExpr(
        "shiftleft(file_no, 36) + row_no AS line_id",
        *SHEET_KEY,
        *label_exprs,
        "periods AS cells",
    )


def _filter_named_rows(df: DataFrame) -> DataFrame:
    named_df = exclude_values(
        require_values(df, ["new_mnemonic"]), "new_mnemonic", [HEADING_ROW]
    )
    return named_df.withColumnRenamed("new_mnemonic", "series_code")


def read_layouts(df: DataFrame) -> DataFrame:
    """Infer each sheet's dates and layout errors. The result is materialised so the planner knows it is small."""
    return materialize(infer_sheet_layouts(_filter_named_rows(df), SHEET_KEY))


def extract_sheet_series(
    df: DataFrame, layouts_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per series in each valid sheet, with all the sheet's dates. Keep the first row per name."""
    layouts_df = read_layouts(df) if layouts_df is None else layouts_df
    return dedupe_series(
        transpose_matrix(_filter_named_rows(df), layouts_df, SHEET_KEY), SHEET_KEY
    )


def select_feature_series(series_df: DataFrame) -> DataFrame:
    """Select features by dropping the latest date, incomplete series and the leading series of screened sheets."""
    complete_df = drop_incomplete_series(drop_latest_period(series_df))
    return skip_leading_series(
        complete_df,
        SHEET_KEY,
        LEADING_SERIES_COUNT,
        ~F.lower("file_name").contains(UNSCREENED_MARKER),
    )


def select_finite_series(df: DataFrame) -> DataFrame:
    """Drop the latest date and keep the series whose remaining values are all finite, for use in statistics."""
    return drop_incomplete_series(
        drop_latest_period(extract_sheet_series(df)), finite=True
    )


def explode_series_cells(series_df: DataFrame) -> DataFrame:
    """Explode to one row per series and date, including missing values."""
    return explode_series(series_df, [*SERIES_KEY, "line_id"], amount="amounts").select(
        *SERIES_KEY, "period_date", "line_id", "amount"
    )


def matrix_cleaned(spark: SparkSession, tables: str) -> DataFrame:
    """Return each sheet's time series in long format, including missing values."""
    return explode_series_cells(
        extract_sheet_series(load_table(spark, tables, "matrix_rows"))
    )


def matrix_gap_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile the series with missing or infinite values, to show which will be dropped from a sheet."""
    profiled_df = profile_gaps(
        extract_sheet_series(load_table(spark, tables, "matrix_rows"))
    )
    return profiled_df.filter("n_missing > 0 OR n_infinite > 0").select(
        *SERIES_KEY, "n_missing", "n_infinite", "first_missing"
    )
