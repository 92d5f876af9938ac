"""Publish all feature tables from the layers written by the upstream feed jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.execution import materialize, run_concurrently, small_frame
from monthwise.operators.columns import union_feeds
from monthwise.operators.filters import exclude_values, keep_values
from monthwise.plans.features.export import (
    resolve_series_labels,
    export_wide,
    build_web_series,
)
from monthwise.plans.features.national import (
    build_national_features,
    write_monthly_features,
)
from monthwise.plans.features.store import (
    STORE_FEEDS,
    STORE_TABLE,
    get_feed_table,
    open_store_table,
    replace_deliveries,
    diff_store_snapshots,
)
from monthwise.plans.incremental import Job, with_delivery_key
from monthwise.plans.jobs import JOBS
from monthwise.plans.market.reports import BENCHMARK
from monthwise.plans.matrix.features import MatrixJob
from monthwise.plans.weather.monthly import WeatherJob
from monthwise.sources.lake import Lake
from monthwise.sources.ledger import REOPENED


def merge_new_runs(lake: Lake) -> DataFrame:
    """Incrementally merge new job runs into the feature store and return the store.

    A republished batch replaces all of its previous rows.
    """
    ledger = lake.ledger(STORE_TABLE)
    merged_runs = {row.batch for row in ledger.finished().collect()}

    def merge_job_runs(job: Job) -> set[str]:
        entries = exclude_values(lake.ledger(job.name).entries(), "status", [REOPENED])
        entries = entries.withColumn(
            "run", F.concat(F.lit(f"{job.feed} run "), "run_no")
        )
        if (
            pending_runs := {
                row.run for row in entries.select("run").distinct().collect()
            }
            - merged_runs
        ):
            folders = entries.groupBy(F.col("batch").alias("folder")).agg(
                F.expr("max_by(run, run_no) AS run"),
                F.expr("min(run_no) < max(run_no) AS republished"),
            )
            deliveries = with_delivery_key(
                keep_values(folders, "run", pending_runs)
            ).select("delivery", "republished")
            job.register(lake)
            replace_deliveries(
                lake, job.feed, job.stored(lake), materialize(deliveries)
            )
        return pending_runs

    new_runs = run_concurrently(
        lake.spark,
        *[
            partial(merge_job_runs, job)
            for job in JOBS.values()
            if job.feed in STORE_FEEDS
        ],
    )
    store = open_store_table(lake)
    if ledger_rows := [(run,) for runs in new_runs for run in runs]:
        ledger.close_run(
            ledger.open_run(), small_frame(lake.spark, ledger_rows, "batch string")
        )
    return store


def reload_batches(lake: Lake, job: Job, folders: Sequence[str]) -> DataFrame:
    """Reprocess batches that were corrected in place, update the feature store, and return the changed rows."""
    before = get_feed_table(lake, job.feed).read()
    job.reload(lake, folders)
    merge_new_runs(lake)
    return diff_store_snapshots(before, get_feed_table(lake, job.feed).read())


def _with_folder_batch_key(df: DataFrame) -> DataFrame:
    """Replace ``batch`` with a composite key that sorts by date and distinguishes folders with the same date."""
    return df.withColumn("batch", F.struct("batch", "folder"))


def publish_features(lake: Lake, benchmark: str = BENCHMARK) -> None:
    """Write the monthly feature table, update the feature store and overwrite the wide export.

    A feed whose job has not run yet contributes no rows.
    """
    run_concurrently(
        lake.spark, *[partial(job.register, lake) for job in JOBS.values()]
    )
    results = {job.feed: job.stored(lake) for job in JOBS.values()}
    results |= {
        feed: _with_folder_batch_key(results[feed])
        for feed in ("epidemic", "web", "price")
    }

    def publish_national_features() -> None:
        # The cleaned layer duplicates all of a station's readings for each of its locations, so means are unaffected.
        readings = _with_folder_batch_key(lake.table(WeatherJob.cleaned))
        feeds = [results[feed] for feed in ("epidemic", "web", "search", "price")]
        write_monthly_features(
            lake, build_national_features(readings, *feeds, benchmark)
        )

    def publish_series() -> None:
        store = merge_new_runs(lake)
        labels = resolve_series_labels(
            lake.input_table("series_labels", required=False),
            MatrixJob.dictionary(lake).read(),
        )
        export_wide(
            lake, union_feeds([store, build_web_series(results["web"])]), labels
        )

    run_concurrently(lake.spark, publish_national_features, publish_series)
