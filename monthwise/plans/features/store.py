"""Feature store: monthly series from five feeds in one long-format table, keeping the latest delivery per key."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import materialize, run_concurrently
from monthwise.operators.aggregates import keep_last
from monthwise.operators.columns import select_or_null
from monthwise.operators.filters import require_values
from monthwise.operators.reshape import explode_series
from monthwise.plans.market.monthly import accepted_months
from monthwise.plans.matrix.sheets import (
    SERIES_KEY,
    select_feature_series,
    extract_sheet_series,
)
from monthwise.plans.series import macro
from monthwise.plans.series.cells import unpivot_rows
from monthwise.plans.series.periodic import PERIODIC_JOBS
from monthwise.sources.catalog import register_partitions
from monthwise.sources.keyed_table import KeyedTable
from monthwise.sources.lake import Lake

STORE_TABLE = "feature_store"

_FOLDER = "features/store"
_COLUMNS = "series_code string, month_start date, amount double, source_name string"
_CANDIDATE_COLUMNS = f"{_COLUMNS}, precedence bigint, delivery string"
_KEY = ["series_code", "month_start"]
_BUCKET = "pmod(xxhash64(series_code), 16)"

# A folder without a date in its name sorts as the oldest.
_BATCH_FILE_EXPR = "concat(coalesce(string(batch), ''), '/', file_name)"

# Column mapping for each feed's transformed rows: series code, date, value, source name, and order within the month.
_FEED_COLUMNS = {
    "price": ("ticker", "month_start", "midpoint", _BATCH_FILE_EXPR, "1"),
    "matrix": (
        "series_code",
        "period_date",
        "amount",
        _BATCH_FILE_EXPR,
        "day(period_date)",
    ),
    "macro": ("series_code", "obs_date", "amount", "folder", "day(obs_date)"),
    "dated": ("series_code", "month_start", "amount", "file_path", "row_no"),
    "quarterly": ("series_code", "month_start", "amount", "file_path", "row_no"),
}

STORE_FEEDS = tuple(_FEED_COLUMNS)


def build_merge_candidates(feed: str, transformed: DataFrame) -> DataFrame:
    """Map a feed's rows to the merge candidate schema, dropping null dates and values.

    Within a delivery, the first value of each month has the highest ``precedence``.
    """
    code_column, date_column, value_column, source_expr, order_expr = _FEED_COLUMNS[
        feed
    ]
    candidates = require_values(transformed, [date_column, value_column]).selectExpr(
        f"{code_column} AS series_code",
        f"trunc({date_column}, 'month') AS month_start",
        f"{value_column} AS amount",
        f"{source_expr} AS source_name",
        f"-bigint({order_expr}) AS precedence",
        *{"delivery"}.intersection(transformed.columns),
    )
    return select_or_null(candidates, _CANDIDATE_COLUMNS)


def winners(offers: DataFrame) -> DataFrame:
    """Deduplicate to the latest value per series and month. Source names are date-prefixed, so the latest sorts last."""
    return keep_last(offers, _KEY, ["source_name", "delivery", "precedence"])


def get_feed_table(lake: Lake, feed: str) -> KeyedTable:
    """Return a feed's table in the store, bucketed by series code."""
    return KeyedTable(
        lake.spark,
        lake.path(f"{_FOLDER}/{feed}"),
        _CANDIDATE_COLUMNS,
        winners,
        partition=_BUCKET,
    )


def replace_deliveries(
    lake: Lake, feed: str, layer: DataFrame, deliveries: DataFrame
) -> None:
    """Replace a feed's stored rows for ``deliveries`` with their current rows in the transformed ``layer``.

    Previous rows of ``republished`` deliveries are removed, and only their series and months are
    looked up in the rest of the layer for fallback values. Only affected buckets are rewritten.
    """
    table = get_feed_table(lake, feed)
    candidates = build_merge_candidates(
        feed, layer.join(deliveries, "delivery", "left_semi")
    )
    if table.last_version() < 0:
        table.replace(candidates, ())
        return
    affected_buckets = table.partitions_of(candidates)
    republished = deliveries.filter("republished")
    stale_rows = table.stored().join(republished, "delivery", "left_semi")
    if not republished.isEmpty() and (stale_buckets := table.partitions_of(stale_rows)):
        # Fallback rows share their keys with stale rows, so they add no buckets and the lookup only needs to run once.
        fallback_candidates = build_merge_candidates(
            feed, layer.join(deliveries, "delivery", "left_anti")
        )
        candidates = candidates.unionByName(
            fallback_candidates.join(stale_rows, _KEY, "left_semi")
        )
        affected_buckets |= stale_buckets
    table.replace(
        table.stored(affected_buckets)
        .join(deliveries, "delivery", "left_anti")
        .unionByName(candidates),
        affected_buckets,
    )


def open_store_table(lake: Lake) -> DataFrame:
    """Point the catalog table at each feed's latest complete snapshots and return it."""
    table_name = lake.table_prefix + STORE_TABLE
    snapshots = {
        (feed, bucket): folder
        for feed in STORE_FEEDS
        for bucket, folder in get_feed_table(lake, feed).snapshots().items()
    }
    schema = f"{_COLUMNS}, feed string, bucket int"
    register_partitions(
        lake.spark,
        table_name,
        lake.path(_FOLDER),
        schema,
        ["feed", "bucket"],
        snapshots,
    )
    return lake.spark.table(table_name).select(
        "feed", "series_code", "month_start", "amount", "source_name"
    )


def merge_deliveries(lake: Lake, transformed: Mapping[str, DataFrame]) -> DataFrame:
    """Upsert the given feeds' transformed rows and return the full store.

    Only buckets that receive rows are rewritten. The catalog table switches to the new files once all
    writes complete. Merging is idempotent and independent of delivery order.
    """

    def upsert_feed(feed: str) -> None:
        get_feed_table(lake, feed).upsert(
            build_merge_candidates(feed, transformed[feed]), snapshot=True
        )

    run_concurrently(lake.spark, *[partial(upsert_feed, feed) for feed in transformed])
    return open_store_table(lake)


def diff_store_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows that were ``inserted``, ``deleted`` or ``updated`` between two snapshots of a feed."""
    old, new = (
        df.selectExpr(
            *_KEY, f"amount AS {prefix}_amount", f"source_name AS {prefix}_source"
        )
        for prefix, df in (("old", before), ("new", after))
    )
    changed = old.join(new, _KEY, "full").filter(
        "NOT (old_amount <=> new_amount AND old_source <=> new_source)"
    )
    change_kind = (
        F.when(F.isnull("old_source"), "inserted")
        .when(F.isnull("new_source"), "deleted")
        .otherwise("updated")
    )
    return changed.select(
        *_KEY,
        change_kind.alias("change_kind"),
        "old_amount",
        "old_source",
        "new_amount",
        "new_source",
    )


def transform_archive(lake: Lake) -> dict[str, DataFrame]:
    """Compute the five jobs' outputs directly from the archived feeds, without writing their layers."""

    def transform_prices() -> DataFrame:
        return accepted_months(lake.input_table("price_quotes"))

    def transform_matrix() -> DataFrame:
        return explode_series(
            select_feature_series(
                extract_sheet_series(lake.input_table("matrix_rows"))
            ),
            SERIES_KEY,
            amount="amounts",
        )

    def transform_macro() -> DataFrame:
        blocks = lake.file_store(macro.FEED).blocks(macro.FEED)
        cells = unpivot_rows(
            macro.macro_rows(
                macro.accepted_blocks(blocks, materialize(macro.check_folders(blocks)))
            )
        )
        return (
            cells
            if macro.has_dictionary(lake.input_table("series_labels"))
            else cells.filter("false")
        )

    transforms = {
        "price": transform_prices,
        "matrix": transform_matrix,
        "macro": transform_macro,
    }
    transforms |= {
        job.feed: partial(job.accepted_cells, lake.file_store(job.feed))
        for job in PERIODIC_JOBS
    }
    return dict(
        zip(transforms, run_concurrently(lake.spark, *transforms.values()), strict=True)
    )


def feature_store_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Merge the transformed series of five feeds into one long-format monthly feature store."""
    lake = Lake.scratch(spark, tables)
    return merge_deliveries(lake, transform_archive(lake))
