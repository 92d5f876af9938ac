"""Export all monthly series as wide tables with one labelled column per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import cached, materialize, run_concurrently
from monthwise.functions.dates import month_range
from monthwise.functions.text import quoted
from monthwise.operators.aggregates import keep_last
from monthwise.operators.columns import union_feeds
from monthwise.operators.filters import require_values
from monthwise.operators.joins import enrich
from monthwise.operators.reshape import align_series, unpivot_measures
from monthwise.plans.features.store import merge_deliveries, transform_archive
from monthwise.plans.matrix.dictionary import offered_labels
from monthwise.plans.web.monthly import MEASURES, SITE_MONTH, site_months
from monthwise.sources.lake import Lake, Layer
from monthwise.sources.wide_csv import SheetLayout, WideSheets

EXPORT_COLUMNS = Layer(
    "feature_columns",
    "features/export/columns",
    "feed string, column_no bigint, column_name string, series_code string, n_months bigint, "
    "first_month date, last_month date",
    "parquet",
    partition_by=(),
)

_SHEET_FOLDER = "features/export/sheets"
_SHEETS = WideSheets(
    ["feed"],
    "series_code",
    order=["series_code"],
    date_header="month_start",
    labelled=True,
)
_SERIES_KEY = ("feed", "series_code")


def build_web_series(monthly: DataFrame) -> DataFrame:
    """Unpivot the web job's output into ``<measure> <site>`` series, using each month's latest batch with a value."""
    unpivoted = unpivot_measures(
        monthly, SITE_MONTH, [*MEASURES, "total_traffic"], "measure"
    )
    group_keys = [
        F.expr("concat(measure, ' ', site)").alias("series_code"),
        F.trunc("time_period", "month").alias("month_start"),
    ]
    latest_values = unpivoted.groupBy(*group_keys).agg(
        F.expr("max_by(amount, struct(batch, time_period)) AS amount")
    )
    return latest_values.withColumn("feed", F.lit("web"))


def resolve_series_labels(labels: DataFrame, sheet_labels: DataFrame) -> DataFrame:
    """Return one ``series_label`` per feed and code. Dated sheet labels override configured labels."""
    all_labels = union_feeds(
        [
            labels.withColumnRenamed("entry_id", "line_id"),
            sheet_labels.withColumn("feed", F.lit("matrix")),
        ]
    )
    return keep_last(
        require_values(all_labels, _SERIES_KEY), _SERIES_KEY, ["batch", "line_id"]
    ).select(*_SERIES_KEY, "series_label")


def export_wide(lake: Lake, series: DataFrame, labels: DataFrame) -> DataFrame:
    """Overwrite the export with ``series`` (one ``amount`` per feed, code and month) and return its column metadata.

    Each feed is written as one CSV table with a column per series and a row for every month in its date range.
    """
    calendars = series.groupBy("feed").agg(
        month_range(F.min("month_start"), F.max("month_start")).alias("dates")
    )
    aligned = align_series(
        series, calendars, ["feed"], ["series_code"], "month_start", "amount"
    )
    labelled = enrich(aligned, labels, _SERIES_KEY).withColumn(
        "series_name", F.coalesce("series_label", "series_code")
    )
    with cached(labelled):
        positioned_series, skewed, tasks = _SHEETS.layout(labelled)
        layout = SheetLayout(materialize(positioned_series), skewed, tasks)
    non_null_months = F.expr(
        "filter(dates, (month, place) -> amounts[place] IS NOT NULL)"
    )
    coverage = _SHEETS.named(layout).withColumn("months", non_null_months)
    column_metadata = coverage.selectExpr(
        "*",
        "bigint(size(months)) AS n_months",
        "array_min(months) AS first_month",
        "array_max(months) AS last_month",
    )
    run_concurrently(
        lake.spark,
        lambda: _SHEETS.write(layout, lake.path(_SHEET_FOLDER), replace_all=True),
        lambda: lake.write(EXPORT_COLUMNS, column_metadata),
    )
    lake.register(EXPORT_COLUMNS)
    return lake.table(EXPORT_COLUMNS)


def read_export(lake: Lake, feed: str) -> DataFrame:
    """Read a feed's full export as a typed wide DataFrame."""
    series_count = lake.table(EXPORT_COLUMNS).filter(F.col("feed") == feed).count()
    reader = lake.spark.read.options(
        header=True, escape='"', multiLine=True, maxColumns=series_count + 2
    )
    sheet = reader.csv(
        lake.path(f"{_SHEET_FOLDER}/feed={feed}"),
        recursiveFileLookup=True,
        lineSep="\n",
    )
    month_column, *series_columns = map(quoted, sheet.columns)
    return sheet.selectExpr(
        f"date({month_column}) AS {month_column}",
        *[f"double({name}) AS {name}" for name in series_columns],
    )


def publish_export(lake: Lake) -> DataFrame:
    """Update the feature store from the archived feeds and export it together with the web series."""
    store, web_series = run_concurrently(
        lake.spark,
        lambda: merge_deliveries(lake, transform_archive(lake)),
        lambda: materialize(
            build_web_series(site_months(lake.input_table("web_reports")))
        ),
    )
    labels = resolve_series_labels(
        lake.input_table("series_labels"),
        offered_labels(lake.input_table("matrix_rows")),
    )
    return export_wide(lake, union_feeds([store, web_series]), labels)


def wide_feature_export(spark: SparkSession, tables: str) -> DataFrame:
    """Publish all feeds' monthly series as wide tables and return each series' column position and date coverage."""
    return publish_export(Lake.scratch(spark, tables))
