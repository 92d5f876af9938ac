"""Tests for the physical plan properties that determine query scalability."""

from __future__ import annotations

import re

import pytest

from monthwise.named_queries import discover_queries
from monthwise.plans.weather.extract import extract_observations
from monthwise.sources.csv_splits import (
    parse_single_line_records,
    scan_lines,
    summarize_splits,
)
from monthwise.sources.tables import load_table
from monthwise.sources.typed_csv import with_folder
from tests.comparing import get_physical_plan
from tests.files import write_files
from tests.odd_archive import day

QUERIES = discover_queries()


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("vaccine_daily_cleaned", 0),
        ("weather_cleaned", 0),
        ("case_daily_deltas", 1),
        ("matrix_cleaned", 1),
        ("frequent_stations_approx", 1),
        ("case_calendar_days", 2),
        ("search_interest_smoothed", 2),
        ("series_lag_features", 3),
    ],
)
def test_query_has_expected_shuffle_count(spark, small_tables, name, shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_physical_plan(QUERIES[name](spark, small_tables)),
                re.MULTILINE,
            )
        )
        == shuffles
    )


def test_filters_are_pushed_down_to_scan(spark, small_tables):
    assert "EqualTo(country_region,US)" in get_physical_plan(
        QUERIES["case_daily_deltas"](spark, small_tables)
    )
    assert "StringStartsWith(file_path,raw-data/macro/)" in get_physical_plan(
        QUERIES["macro_point_in_time"](spark, small_tables)
    )
    readings_df, stations_df = (
        load_table(spark, small_tables, name)
        for name in ("weather_readings", "weather_stations")
    )
    observations_df = extract_observations(
        readings_df, stations_df, day("2023-05-31"), 3
    )
    assert "GreaterThanOrEqual(obs_month,2023-02-28)" in get_physical_plan(
        observations_df
    )


@pytest.mark.parametrize(
    ("name", "unused"), [("pending_batches", "body"), ("weather_anomalies", "prcp")]
)
def test_unused_columns_are_pruned(spark, small_tables, name, unused):
    read_schemas = re.findall(
        "ReadSchema: .*", get_physical_plan(QUERIES[name](spark, small_tables))
    )
    assert read_schemas and not any(unused in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "name",
    ["weather_cleaned", "epidemic_state_daily", "matrix_unit_norm", "pending_batches"],
)
def test_broadcast_is_not_forced_for_unbounded_tables(spark, small_tables, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in get_physical_plan(QUERIES[name](session, small_tables))


@pytest.mark.parametrize(
    "name",
    [
        "case_daily_deltas",
        "case_corrections",
        "epidemic_state_daily",
        "series_variance_buckets",
    ],
)
def test_skewed_group_is_split_into_slices(tight, odd_tables, name):
    assert "_slice" in get_physical_plan(QUERIES[name](tight, odd_tables))


def test_path_is_decoded_per_split_not_per_line(spark, tmp_path):
    root = write_files(tmp_path, {"march/counts.csv": "n\n1\n"})
    splits_df = with_folder(
        summarize_splits(parse_single_line_records(scan_lines(spark, [root]))), root
    )
    plan_from_scan = get_physical_plan(splits_df.filter("folder = 'march'")).partition(
        "(1) Scan"
    )[2]
    assert plan_from_scan.index("decode(") > plan_from_scan.rindex("HashAggregate")


def test_top_n_applies_partial_limit_before_shuffle(spark, small_tables):
    assert "10, Partial" in get_physical_plan(
        QUERIES["top_incidence_states"](spark, small_tables)
    )
