"""Streaming aggregation of price quotes into monthly price ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthwise.functions.dates import month_start
from monthwise.operators.filters import require_values
from monthwise.plans.market.monthly import dated_quotes
from monthwise.sources.tables import load_table
from monthwise.storage import create_output_folder
from monthwise.streaming.runner import StreamJob, upsert_into


class MarketMonthlyStream(StreamJob):
    """Track the first, last, min and max midpoint per batch, ticker and month. Date ties use the highest midpoint."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.months = self.latest_rows(
            "months",
            ["batch", "ticker", "month_start"],
            "batch date, ticker string, month_start date, first_midpoint double, last_midpoint double, "
            "min_midpoint double, max_midpoint double",
        )

    def writer(self, quotes: DataFrame) -> DataStreamWriter:
        monthly_ranges = (
            require_values(dated_quotes(quotes), ["quote_date", "midpoint"])
            .groupBy("batch", "ticker", month_start("quote_date").alias("month_start"))
            .agg(
                F.expr(
                    "max(struct(-day(quote_date), midpoint)).midpoint AS first_midpoint"
                ),
                F.expr(
                    "max(struct(day(quote_date), midpoint)).midpoint AS last_midpoint"
                ),
                F.expr("min(midpoint) AS min_midpoint"),
                F.expr("max(midpoint) AS max_midpoint"),
            )
        )
        return upsert_into(monthly_ranges, self.months)

    def result(self) -> DataFrame:
        return self.months.read().drop("epoch")


def stream_market_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill all quotes and return each ticker's monthly first, last, min and max midpoint."""
    return MarketMonthlyStream(spark, create_output_folder(spark, "stream")).backfill(
        load_table(spark, tables_dir, "price_quotes")
    )
