"""Validation checks to run on deliveries before processing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.operators.aggregates import value_counts
from monthwise.operators.columns import union_feeds
from monthwise.plans.web.monthly import CONVERSION, file_kind
from monthwise.sources.tables import SCHEMAS, load_table
from monthwise.sources.typed_csv import CsvSchema, read_csv, write_batches
from monthwise.storage import create_output_folder


def count_batch_inputs(
    cases: DataFrame, vaccines: DataFrame, web_reports: DataFrame
) -> DataFrame:
    """Count the first-input, second-input and unclassified rows in each batch of the two-input feeds,
    and flag whether both inputs are present."""
    combined = union_feeds(
        [
            cases.selectExpr("'epidemic' AS feed", "batch", "true AS is_first"),
            vaccines.selectExpr("'epidemic' AS feed", "batch", "false AS is_first"),
            web_reports.select(
                F.lit("web").alias("feed"),
                "batch",
                (file_kind() == CONVERSION).alias("is_first"),
            ),
        ]
    )
    counts = combined.groupBy("feed", "batch").agg(
        F.expr("count_if(is_first) AS first_rows"),
        F.expr("count_if(NOT is_first) AS second_rows"),
        F.expr("count_if(is_first IS NULL) AS skipped_rows"),
    )
    return counts.withColumn(
        "is_complete", F.expr("first_rows > 0 AND second_rows > 0")
    )


def count_rows_by_key(feeds: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return each key's row count and share of rows per batch, given ``{feed: (df, key_column)}``."""
    group_keys = ["feed", "batch"]
    keyed_feeds = [
        df.select(
            F.lit(feed).alias("feed"), "batch", F.col(key_column).alias("key_value")
        )
        for feed, (df, key_column) in feeds.items()
    ]
    counts = value_counts(union_feeds(keyed_feeds), "key_value", group_keys)
    # Safe to broadcast: there is only one row per feed and delivery date.
    totals = F.broadcast(
        counts.groupBy(*group_keys).agg(F.expr("sum(n_rows) AS batch_rows"))
    )
    return counts.join(totals, group_keys).selectExpr(
        *group_keys, "key_value", "n_rows", "n_rows / batch_rows AS row_share"
    )


def batch_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each batch of the epidemic and web feeds has both inputs."""
    return count_batch_inputs(
        *[
            load_table(spark, tables, name)
            for name in ("case_reports", "vaccine_reports", "web_reports")
        ]
    )


def feed_key_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows per ticker, site and search category in each batch."""
    return count_rows_by_key(
        {
            "price": (load_table(spark, tables, "price_quotes"), "ticker"),
            "web": (load_table(spark, tables, "web_reports"), "site"),
            "search": (load_table(spark, tables, "search_interest"), "category"),
        }
    )


def typed_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the web feed to CSV batch folders and read it back with its schema, normalizing missing values."""
    root = create_output_folder(spark, "batches")
    write_batches(load_table(spark, tables, "web_reports"), root)
    return read_csv(spark, root, CsvSchema(SCHEMAS["web_reports"], marks_in_text=True))
