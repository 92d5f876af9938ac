"""Streaming jobs that update case and vaccination results as reports arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from monthwise.operators.aggregates import keep_last
from monthwise.operators.columns import select_or_null, union_feeds
from monthwise.operators.filters import keep_values, require_values
from monthwise.operators.joins import keep_matching, merge_panels
from monthwise.operators.windows import with_lag
from monthwise.plans.epidemic.panel import (
    STATE_DAY_KEY,
    filter_domestic_reports,
    filter_state_cases,
)
from monthwise.sources.tables import load_table
from monthwise.sources.typed_csv import list_batches, write_table
from monthwise.storage import exists, create_output_folder
from monthwise.streaming.runner import StreamJob

_STATE_DAY_KEY = ("province_state", "report_date")
_RECENCY_ORDER = ("batch", "line_id")
_STATE_BUCKETS = 16

_FEED_MEASURES = {
    "case": ("confirmed", "deaths"),
    "vaccine": ("people_at_least_one_dose", "people_fully_vaccinated"),
}
_PAIR_COLUMNS = (
    "case_line bigint, vaccine_line bigint, batch date, province_state string, report_date date, confirmed bigint, "
    "deaths bigint, people_at_least_one_dose bigint, people_fully_vaccinated bigint"
)


class CaseDeltasStream(StreamJob):
    """Maintains the latest cumulative case count per state and day, and its increase over the previous reported day.

    Each micro-batch is merged with the stored rows for the states it contains, reading only their buckets.
    Only new or restated days are upserted, along with the day after each, whose delta also changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = self.latest_rows(
            "days",
            _STATE_DAY_KEY,
            "province_state string, report_date date, total_cases bigint, new_cases bigint, is_correction boolean, "
            "batch date, line_id bigint",
            partition=f"pmod(xxhash64(province_state), {_STATE_BUCKETS})",
        )

    def writer(self, cases: DataFrame) -> DataStreamWriter:
        totals = require_values(filter_state_cases(cases), ["confirmed"]).selectExpr(
            *_STATE_DAY_KEY, *_RECENCY_ORDER, "confirmed AS total_cases"
        )
        return totals.writeStream.foreachBatch(self._absorb)

    def _absorb(self, totals: DataFrame, epoch: int) -> None:
        incoming = totals.withColumn("epoch", F.lit(epoch).cast("bigint"))
        states = totals.select("province_state").distinct()
        stored = self.days.stored(self.days.partitions_of(totals))
        existing = keep_matching(
            stored.select(*incoming.columns), states, ["province_state"]
        )
        latest = keep_last(
            existing.unionByName(incoming), _STATE_DAY_KEY, _RECENCY_ORDER
        )
        lag_columns = {"total_before": "total_cases", "epoch_before": "epoch"}
        lagged = with_lag(
            latest, ["province_state"], ["report_date"], lag_columns, split=False
        )
        changed = lagged.filter(f"{epoch} IN (epoch, epoch_before)").selectExpr(
            "*",
            "greatest(total_cases - total_before, 0) AS new_cases",
            "coalesce(total_cases < total_before, false) AS is_correction",
        )
        self.days.upsert(changed.withColumn("epoch", F.lit(epoch)), epoch)

    def result(self) -> DataFrame:
        return self.days.read().drop(*_RECENCY_ORDER, "epoch")


class HealthJoinStream(StreamJob):
    """Full outer join of case and vaccination reports on batch, state and day.

    Incoming reports are stored by batch. A batch closes once both streams have moved past it, and is
    then joined and written. Spark's built-in stream-stream join would send all rows for a key to one
    task, never emit the last batch's unmatched rows, and drop late data. Here hot keys are salted,
    open batches are joined when the result is read, and a late row causes its batch to be rejoined.
    """

    expects_batch_order = True

    def writer(self, cases: DataFrame, vaccines: DataFrame) -> DataStreamWriter:
        tagged_streams = [
            reports.withColumnRenamed("line_id", f"{feed}_line").withColumn(
                "feed", F.lit(feed)
            )
            for feed, reports in zip(_FEED_MEASURES, (cases, vaccines), strict=True)
        ]
        incoming = require_values(
            filter_domestic_reports(union_feeds(tagged_streams)), STATE_DAY_KEY
        ).drop("country_region")
        return incoming.writeStream.foreachBatch(self._absorb)

    def _absorb(self, incoming: DataFrame, epoch: int) -> None:
        with_epoch = incoming.withColumn("epoch", F.lit(epoch))
        write_table(
            with_epoch, f"{self.folder}/reports", "parquet", ["feed", "batch", "epoch"]
        )
        batches_by_feed = {
            feed: self._batches(f"reports/feed={feed}") for feed in _FEED_MEASURES
        }
        cutoff_date = min(
            max(days, default=dt.date.min) for days in batches_by_feed.values()
        )
        joined_batches = self._batches("pairs")
        batches_to_join = {
            day
            for feed, days in batches_by_feed.items()
            for day in days
            if day < cutoff_date
            and (day not in joined_batches or self._has_arrivals(feed, day, epoch))
        }
        if batches_to_join:
            write_table(
                self._pairs_of(batches_to_join),
                f"{self.folder}/pairs",
                "parquet",
                ["batch"],
            )

    def result(self) -> DataFrame:
        received_batches = set().union(
            *[self._batches(f"reports/feed={feed}") for feed in _FEED_MEASURES]
        )
        open_batch_rows = self._pairs_of(received_batches - self._batches("pairs"))
        return open_batch_rows.unionByName(self.appended_rows("pairs", _PAIR_COLUMNS))

    def _batches(self, name: str) -> set[dt.date]:
        return set(list_batches(self.spark, f"{self.folder}/{name}").values())

    def _has_arrivals(self, feed: str, day: dt.date, epoch: int) -> bool:
        return exists(
            self.spark, f"{self.folder}/reports/feed={feed}/batch={day}/epoch={epoch}"
        )

    def _pairs_of(self, batches: set[dt.date]) -> DataFrame:
        stored = self.appended_rows(
            "reports", f"{_PAIR_COLUMNS}, feed string, epoch bigint"
        )
        reports = keep_values(stored, "batch", batches)
        cases, vaccines = [
            keep_values(reports, "feed", [feed]).select(
                *STATE_DAY_KEY, f"{feed}_line", *measures
            )
            for feed, measures in _FEED_MEASURES.items()
        ]
        return select_or_null(
            merge_panels(cases, vaccines, STATE_DAY_KEY), _PAIR_COLUMNS
        )


def stream_case_deltas(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return daily new cases after streaming all cumulative totals, including late, out-of-order and restated ones."""
    return CaseDeltasStream(spark, create_output_folder(spark, "stream")).backfill(
        load_table(spark, archive_dir, "case_reports")
    )


def stream_health_join(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Join the case and vaccination streams on batch, state and day, keeping unmatched reports."""
    cases = load_table(spark, archive_dir, "case_reports")
    vaccines = load_table(spark, archive_dir, "vaccine_reports")
    return HealthJoinStream(spark, create_output_folder(spark, "stream")).backfill(
        cases, vaccines
    )
