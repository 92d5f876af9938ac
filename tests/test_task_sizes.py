"""Tests that larger inputs increase task count, not task size, without changing results. All test data is synthetic."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.execution import materialize
from monthwise.operators.labels import assign_column_names
from monthwise.operators.reshape import align_series
from monthwise.operators.skew import repartition_in_order
from monthwise.operators.windows import number_rows
from monthwise.plans.series.monthly import (
    build_change_profiles,
    compute_lag_features,
    resample_monthly,
)
from monthwise.plans.weather.history import get_current_readings_table, merge_snapshots
from monthwise.plans.weather.monthly import INDICATORS, WeatherJob, clean_readings
from monthwise.sources.file_store import DirectoryFileStore, TableFileStore
from monthwise.sources.lake import Lake
from monthwise.sources.typed_csv import CsvSchema, read_csv, write_batches
from monthwise.sources.wide_csv import WideSheets
from tests.comparing import assert_rows
from tests.files import write_files

TWO_YEAR_CSV = "date,a,b,c" + "".join(
    f"\n202{n}-{month}-1,{n},{n},{n}" for n in (1, 2) for month in range(1, 13)
)


@pytest.fixture(scope="module")
def sized(spark) -> SparkSession:
    """Return a session with a target task size of a few kilobytes and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.monthwise.taskBytes", 8_000)
    session.conf.set("spark.monthwise.taskCells", 500)
    session.conf.set("spark.monthwise.hotGroupRows", 1_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def stored(spark: SparkSession, num_rows: int, *exprs: str) -> DataFrame:
    return materialize(spark.range(num_rows, numPartitions=1).selectExpr(*exprs))


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ordered_partition_size_does_not_grow_with_input(sized):
    small_counts, large_counts = (
        count_rows_per_partition(
            repartition_in_order(stored(sized, num_rows, "id"), "id")
        )
        for num_rows in (10_000, 40_000)
    )
    assert sum(large_counts) == 40_000
    assert max(large_counts) < 2 * max(small_counts)


def test_split_row_numbering_does_not_reshuffle_sorted_rows(spark):
    numbered_df = number_rows(
        stored(spark, 50, "0 AS sheet", "id"),
        ["sheet"],
        ["id"],
        "place",
        "size",
        split=True,
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(numbered_df)
    assert sorted(map(tuple, numbered_df.collect())) == [
        (0, i, i + 1, 50) for i in range(50)
    ]


def make_skewed_readings(spark: SparkSession, num_rows: int) -> DataFrame:
    """Build readings where half the rows share one station and month, and a few have a null station ID."""
    return stored(
        spark,
        num_rows,
        "CASE WHEN id % 2 = 0 THEN '0' WHEN id % 101 > 0 THEN string(id div 20) END AS station_id",
        "add_months(date'2022-01-01', int(IF(id % 2 = 0, 0, id % 5))) AS obs_month",
        "IF(id % 4 = 1, date'2023-02-01', date'2023-01-01') AS batch",
        "double(id) AS tavg",
        *[f"1D AS {indicator}" for indicator in INDICATORS[1:]],
    )


def test_cleaning_distributes_skewed_station_across_tasks(spark, sized):
    def build_cleaned_readings(session: SparkSession) -> DataFrame:
        stations_df = stored(
            session,
            500,
            "string(id div 2) AS station_id",
            "string(id % 3) AS state_code",
        )
        regions_df = stored(
            session,
            2,
            "string(id) AS state_code",
            "'R' AS region_name",
            "'S' || id AS state_name",
        )
        return clean_readings(
            make_skewed_readings(session, 20_000), stations_df, regions_df
        )

    rows = (
        build_cleaned_readings(sized)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
    assert Counter(row[:-1] for row in rows) == Counter(
        map(tuple, build_cleaned_readings(spark).collect())
    )


def test_split_column_naming_does_not_shuffle_series(spark):
    series_df = stored(
        spark,
        3,
        "0 AS sheet",
        "'T' || id AS code",
        "IF(id < 2, 'Same', 'Other') AS series_name",
    )
    named_df = assign_column_names(series_df, ["sheet"], "code", "Date", split=True)
    assert "Exchange hashpartitioning" not in get_executed_plan(named_df)
    assert sorted(row.column_name for row in named_df.collect()) == [
        "Other",
        "Same [T0]",
        "Same [T1]",
    ]


def make_series_files(spark: SparkSession, num_files: int) -> TableFileStore:
    """Build a file store with one series per file, each with values in January and March."""
    body_expr = r"'date,' || md5(string(id)) || '\n2022-01-20,9\n2022-01-05,1\n2022-03-01,3' AS body"
    return TableFileStore(
        stored(
            spark,
            num_files,
            "'raw-data/f/' || id || '.csv' AS file_path",
            "now() AS modified_at",
            body_expr,
        )
    )


def test_resampling_partition_size_does_not_grow_with_file_count(sized):
    small_df, large_df = (
        resample_monthly(make_series_files(sized, num_files))
        for num_files in (200, 800)
    )
    assert max(count_rows_per_partition(large_df)) < 2 * max(
        count_rows_per_partition(small_df)
    )
    month_counts = Counter(
        (row.month_start.month, row.amount, row.is_filled) for row in large_df.collect()
    )
    assert month_counts == {(1, 1, False): 800, (2, 1, True): 800, (3, 3, False): 800}


def test_lag_features_keep_small_partitions_from_resampling(sized):
    features_df = compute_lag_features(resample_monthly(make_series_files(sized, 800)))
    rows = features_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 8
    assert Counter(row.lag_1 for row in rows) == {None: 800, 1: 1_600}


@pytest.fixture(scope="module")
def short_texts(spark) -> SparkSession:
    """Return a session whose target text size per task is ten copies of ``TWO_YEAR_CSV``."""
    session = spark.newSession()
    session.conf.set("spark.monthwise.taskTextBytes", 10 * len(TWO_YEAR_CSV))
    return session


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(df)
        )
    ]


def test_lag_partition_size_does_not_grow_with_highly_compressible_files(short_texts):
    exprs = [
        "'raw-data/' || id || '/a.csv' AS file_path",
        "now() AS modified_at",
        f"'{TWO_YEAR_CSV}' AS body",
    ]
    stores = (
        TableFileStore(stored(short_texts, num_files, *exprs))
        for num_files in (50, 200)
    )
    small_df, large_df = (
        compute_lag_features(resample_monthly(store)) for store in stores
    )
    assert max(count_rows_per_partition(large_df)) < 2 * max(
        count_rows_per_partition(small_df)
    )
    assert get_shuffle_partition_counts(large_df) == [20, 20, 20]
    growth_counts = Counter(
        (row.amount, row.lag_12, row.yearly_growth) for row in large_df.collect()
    )
    assert growth_counts == {(1, None, None): 7_200, (2, 1, 1): 7_200}


def test_lag_partition_count_scales_with_raw_csv_size_in_directory_store(
    short_texts, tmp_path
):
    path_templates = (
        "raw-data/f/{}/a.csv",
        "raw-data/f/{}/a.txt",
        "cleaned-data/f/{}/a.csv",
    )
    root = write_files(
        tmp_path,
        {
            template.format(delivery): TWO_YEAR_CSV
            for template in path_templates
            for delivery in range(60)
        },
    )
    features_df = compute_lag_features(
        resample_monthly(DirectoryFileStore(short_texts, root))
    )
    assert get_shuffle_partition_counts(features_df) == [6, 6, 6]
    assert Counter(row.lag_12 for row in features_df.collect()) == {None: 36, 1: 36}


def test_lag_features_are_empty_when_store_has_no_content(short_texts, tmp_path):
    files_df = stored(
        short_texts,
        1,
        "'raw-data/f/a.csv' AS file_path",
        "now() AS modified_at",
        "string(NULL) AS body",
    )
    for store in (
        TableFileStore(files_df),
        DirectoryFileStore(short_texts, str(tmp_path)),
    ):
        assert compute_lag_features(resample_monthly(store)).collect() == []


def test_change_profiles_keep_small_partitions_from_resampling(sized):
    profiles_df = build_change_profiles(
        resample_monthly(make_series_files(sized, 800)), dt.date(2022, 3, 1), 2
    )
    rows = profiles_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 8
    assert [row.amounts for row in rows] == [[0, 2]] * 800


def test_large_merge_is_distributed_across_tasks(spark, sized, tmp_path):
    def merge_and_read(session: SparkSession, dir_name: str) -> DataFrame:
        current_table = get_current_readings_table(session, str(tmp_path / dir_name))
        merge_snapshots(current_table, make_skewed_readings(session, 20_000))
        return current_table.read()

    rows = (
        merge_and_read(sized, "sized")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 6
    assert Counter(row[:-1] for row in rows) == Counter(
        map(tuple, merge_and_read(spark, "plain").collect())
    )


@pytest.mark.parametrize("first_sheet", [1, 45])
def test_wide_sheet_partitions_are_sized_by_cell_count(sized, tmp_path, first_sheet):
    array_exprs = [
        "sequence(date'2023-01-01', date'2023-04-10') AS dates",
        "array_repeat(double(id), 100) AS amounts",
    ]
    series_df = stored(
        sized,
        200,
        f"IF(id < {first_sheet}, 0, id div 8) AS sheet",
        "string(id) AS code",
        *array_exprs,
    )
    sheets = WideSheets(["sheet"], "code", ["code"])
    layout = sheets.layout(series_df)
    assert layout.crowded == (first_sheet == 45)
    assert layout.crowded or max(count_rows_per_partition(layout.series)) < 50
    sheets.write(layout, str(tmp_path))
    cells = (
        sheets.read_cells(sized, str(tmp_path), "day")
        .select("column_name", "amount")
        .collect()
    )
    assert Counter(map(tuple, cells)) == {
        (str(series_id), series_id): 100 for series_id in range(200)
    }


def test_alignment_distributes_large_folder_across_tasks(sized):
    values_df = stored(
        sized,
        2_000,
        "'f' AS folder",
        "md5(string(id)) AS code",
        "date'2023-01-02' AS day",
        "1D AS value",
    )
    calendars_df = stored(
        sized,
        1,
        "'f' AS folder",
        "sequence(date'2023-01-01', date'2023-01-03') AS dates",
    )
    aligned_df = align_series(
        values_df, calendars_df, ["folder"], ["code"], "day", "value"
    )
    rows = aligned_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < len(rows) * 0.6
    assert [row.amounts for row in rows] == [[None, 1, None]] * 2_000


def test_skewed_station_is_split_across_cleaned_weather_files(sized, tmp_path):
    job = WeatherJob()
    lake = Lake(sized, str(tmp_path), str(tmp_path / "out"))
    stored(sized, 1, "'0' AS station_id", "'A' AS state_code").write.parquet(
        f"{tmp_path}/weather_stations.parquet"
    )
    stored(sized, 1, "'A' AS state_code", "'S' AS state_name").write.parquet(
        f"{tmp_path}/state_regions.parquet"
    )
    write_batches(make_skewed_readings(sized, 8_000), lake.raw_folder(job.feed))
    job.load(lake)
    row_counts = [
        len(path.read_text().splitlines()) - 1
        for path in (tmp_path / "out" / job.cleaned.folder).rglob("*.csv")
    ]
    assert sum(row_counts) == 8_000
    assert max(row_counts) < 2_000


def get_write_plans(spark: SparkSession, path: str) -> list[str]:
    """Return the operator tree of each physical plan that wrote to ``path``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    return [
        plan.partition("\n\n")[0]
        for plan in plans
        if f"{path}, " in plan and "InsertInto" in plan
    ]


def test_writing_readings_does_not_sort_by_batch(spark, tmp_path):
    job = WeatherJob()
    lake = Lake(spark, str(tmp_path), str(tmp_path / "out"))
    stored(spark, 1, "'0' AS station_id", "'A' AS state_code").write.parquet(
        f"{tmp_path}/weather_stations.parquet"
    )
    stored(spark, 1, "'A' AS state_code", "'S' AS state_name").write.parquet(
        f"{tmp_path}/state_regions.parquet"
    )
    write_batches(make_skewed_readings(spark, 400), lake.raw_folder(job.feed))
    job.run(lake, land=False)
    assert_rows(
        lake.table(job.cleaned).select(make_skewed_readings(spark, 0).columns),
        make_skewed_readings(spark, 400).collect(),
    )
    for path in (lake.raw_folder(job.feed), lake.path(job.cleaned.folder)):
        assert ["Sort" in plan for plan in get_write_plans(spark, path)] == [False]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("open_files", [2, 100])
def test_interleaved_batches_round_trip_regardless_of_open_file_limit(
    spark, tmp_path, open_files
):
    session = spark.newSession()
    session.conf.set("spark.monthwise.openFiles", open_files)
    batch_expr = "date'2023-01-01' + int(nullif(id % 5, 0)) AS batch"
    df = stored(
        session,
        60,
        batch_expr,
        "array('a', '', NULL)[int(id % 3)] AS note",
        "id div 30 AS n",
    )
    write_batches(df, str(tmp_path))
    write_batches(df.limit(0), str(tmp_path))
    assert len(list(tmp_path.rglob("*.csv"))) == 5
    assert_rows(
        read_csv(
            session, str(tmp_path), CsvSchema("batch date, note string, n bigint")
        ),
        df.collect(),
    )
