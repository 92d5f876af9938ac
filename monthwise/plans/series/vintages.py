"""Point-in-time values and revision history of economic series, where every delivery restates past values."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.operators.aggregates import keep_last
from monthwise.operators.windows import build_change_history
from monthwise.plans.series.cells import unpivot_rows
from monthwise.plans.series.macro import FEED, macro_rows
from monthwise.settings import HOT_GROUP_ROWS
from monthwise.sources.file_store import FileStore, open_store, filter_raw_csv_files

CUTOFF_DATES = tuple(dt.date(2023, month, 1) for month in (3, 4, 5, 6))

_CELL_ORDER = ("file_path", "row_no", "column_no")


def read_macro_observations(store: FileStore) -> DataFrame:
    """Read all dated numeric observations from the macro files, including folders the macro job rejects."""
    cells = unpivot_rows(macro_rows(store.blocks(FEED))).filter("amount IS NOT NULL")
    return cells.select(
        "series_code", "obs_date", "modified_at", *_CELL_ORDER, "amount"
    )


def get_point_in_time_values(
    store: FileStore, cutoff_dates: Sequence[dt.date] = CUTOFF_DATES
) -> DataFrame:
    """Return each series' latest observation from files that arrived before 00:00 UTC on each cutoff date."""
    order_by = ["obs_date", "modified_at", *_CELL_ORDER]
    arrival_date = F.expr(
        "date_from_unix_date(int(floor(unix_seconds(modified_at) / 86400)))"
    )
    # Deduplicate to one row per series and arrival date before exploding by cutoff date.
    daily_latest = keep_last(
        read_macro_observations(store).withColumn("arrived", arrival_date),
        ["series_code", "arrived"],
        order_by,
    )
    candidates = daily_latest.withColumn(
        "as_of", F.explode(F.lit(list(cutoff_dates)))
    ).filter("arrived < as_of")
    return keep_last(candidates, ["as_of", "series_code"], order_by).select(
        "as_of", "series_code", "obs_date", "amount", "file_path"
    )


def build_revision_history(store: FileStore) -> DataFrame:
    """Build an SCD Type 2 history per series and observation date, with validity intervals based on arrival time."""
    keys = ["series_code", "obs_date"]
    deliveries = keep_last(
        read_macro_observations(store), [*keys, "modified_at"], _CELL_ORDER
    ).drop(*_CELL_ORDER)
    # Each key has at most one row per file, so the skew check is only needed when the file count is very large.
    if filter_raw_csv_files(store.listing(), FEED).count() <= HOT_GROUP_ROWS.get(
        deliveries.sparkSession
    ):
        versions = build_change_history(
            deliveries, keys, "modified_at", "amount", split=False
        )
    else:
        versions = build_change_history(
            materialize(deliveries), keys, "modified_at", "amount"
        )
    return versions.selectExpr(
        *keys, "int(version_no) AS version_no", "amount", "valid_from", "valid_to"
    )


def macro_point_in_time(spark: SparkSession, tables: str) -> DataFrame:
    """Return each economic series' latest observation as of each month start, for backtests without look-ahead bias."""
    return get_point_in_time_values(open_store(spark, tables))


def macro_revision_history(spark: SparkSession, tables: str) -> DataFrame:
    """Consolidate all economic series deliveries into a revision history with validity intervals."""
    return build_revision_history(open_store(spark, tables))
