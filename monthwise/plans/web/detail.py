"""Segment-level conversions and channel-level traffic, which the web job's output does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.numbers import decode_censored
from monthwise.operators.aggregates import keep_first
from monthwise.operators.filters import require_values
from monthwise.plans.web.monthly import (
    CENSORED_TRAFFIC,
    CONVERSION,
    MEASURES,
    SEGMENTED_SITE,
    SITE_MONTH,
    TRAFFIC,
    rows_of_kind,
    site_conversions,
)
from monthwise.sources.tables import load_table

# Channels to pivot into columns.
CHANNELS = ("Direct", "Organic Search", "Paid Search", "Referrals", "Social", "Email")


def deduplicate_conversion_segments(
    conversions: DataFrame, segmented_site: str = SEGMENTED_SITE
) -> DataFrame:
    """Return the first row and the row count per batch, conversion name and month, preserving every segment."""
    valid_conversions = require_values(
        conversions, ["segment"], scope=F.col("site") == segmented_site
    )
    keys = ["batch", "conversion_name", "time_period"]
    named_conversions = site_conversions(valid_conversions, segmented_site).select(
        *keys, "line_id", *MEASURES
    )
    return keep_first(
        named_conversions, keys, ["line_id"], F.expr("count(*) AS n_copies")
    )


def pivot_traffic_by_channel(traffic: DataFrame) -> DataFrame:
    """Pivot each channel's first value per site and month, adding the all-channel total and censored value count."""
    valid_traffic = require_values(traffic, SITE_MONTH).select(
        *SITE_MONTH, "channel", "line_id", "channel_traffic"
    )
    deduplicated = keep_first(valid_traffic, [*SITE_MONTH, "channel"], ["line_id"])
    return (
        deduplicated.withColumn(
            "amount", decode_censored("channel_traffic", CENSORED_TRAFFIC)
        )
        .groupBy("batch", "site", "time_period")
        .agg(
            *[
                F.expr(
                    f"max(IF(channel = '{channel}', amount, NULL)) AS {channel.lower().replace(' ', '_')}"
                )
                for channel in CHANNELS
            ],
            F.expr("coalesce(sum(amount), 0) AS total_traffic"),
            F.count_if(F.col("channel_traffic").isin(*CENSORED_TRAFFIC)).alias(
                "n_censored"
            ),
        )
    )


def web_conversion_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Return deduplicated conversions, keeping each segment of the segmented site under its own name."""
    return deduplicate_conversion_segments(
        rows_of_kind(load_table(spark, tables, "web_reports"), CONVERSION)
    )


def web_traffic_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Return traffic per site and month, with one column per channel."""
    return pivot_traffic_by_channel(
        rows_of_kind(load_table(spark, tables, "web_reports"), TRAFFIC)
    )
