"""Dry-run validation: find the inputs that the jobs would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.operators.columns import union_feeds
from monthwise.plans.market.monthly import check_files, ticker_months
from monthwise.plans.matrix.sheets import read_layouts
from monthwise.plans.series import macro
from monthwise.plans.series.periodic import PERIODIC_JOBS
from monthwise.sources.file_store import FileStore, open_store
from monthwise.sources.tables import load_table


def find_rejections(
    quotes: DataFrame, sheet_rows: DataFrame, store: FileStore
) -> DataFrame:
    """Return each invalid price file, sheet, macro folder and dated or quarterly file, with one ``reason``.

    Applies each job's validation checks to all deliveries, including those already processed.
    """
    batch_path_expr = "concat(batch, '/', file_name)"
    checks = [
        ("price", batch_path_expr, check_files(ticker_months(quotes))),
        (
            "matrix",
            batch_path_expr,
            read_layouts(sheet_rows).select("batch", "file_name", "reason").distinct(),
        ),
        (macro.FEED, "folder", macro.check_folders(store.blocks(macro.FEED))),
        *[
            (job.feed, "file_path", job.rejected_files(store.blocks(job.feed)))
            for job in PERIODIC_JOBS
        ],
    ]
    feed_results = [
        df.selectExpr(f"'{feed}' AS feed", f"{source_expr} AS source_name", "reason")
        for feed, source_expr, df in checks
    ]
    return union_feeds(feed_results).filter("reason IS NOT NULL")


def rejected_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Return the files and folders that the jobs would reject, with the rejection reason."""
    quotes = load_table(spark, tables, "price_quotes")
    sheet_rows = load_table(spark, tables, "matrix_rows")
    return find_rejections(quotes, sheet_rows, open_store(spark, tables))
