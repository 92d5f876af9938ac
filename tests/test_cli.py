"""End-to-end CLI tests of all jobs, from raw files to catalog tables. Expected results were calculated by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from monthwise.cli import main
from monthwise.plans.features.export import read_export
from monthwise.sources.lake import Lake
from tests.comparing import assert_rows
from tests.deliveries import DELIVERIES
from tests.files import read_csv_files, fingerprint, write_files
from tests.odd_archive import day

SINGLE_VALUE_CSV_TEMPLATE = "Date,A\n2020-05-31,{}\n"


def command(lake: Lake, *args: str) -> int:
    return main(
        [
            *args,
            "--input",
            lake.input_root,
            "--output",
            lake.output_root,
            "--table-prefix",
            lake.table_prefix,
        ]
    )


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    root = tmp_path_factory.mktemp("cli")
    spark.sql("CREATE DATABASE worked")
    lake = Lake(
        spark, write_files(root / "in", DELIVERIES), str(root / "out"), "worked."
    )
    assert (
        command(lake, "run", "all", "--strict", "--segmented-site", "shop.example") == 0
    )
    return lake


def test_weather(spark, lake):
    assert_rows(
        spark.sql(
            "SELECT month(obs_month), avg_tavg, min_tavg, max_tavg, avg_prcp FROM worked.weather_transformed"
        ),
        [(1, 6, 0, 12, 2), (2, 5, 5, 5, None)],
    )
    assert_rows(
        spark.sql(
            "SELECT station_id, region_name, count(*) FROM worked.weather_cleaned GROUP BY ALL"
        ),
        [
            ("00123", "North", 3),
            ("00123", "South", 3),
            ("KXYZ0", None, 1),
            ("99999", None, 1),
        ],
    )


def test_epidemic(spark, lake):
    panel = (
        spark.table("worked.epidemic_cleaned")
        .orderBy("province_state", "report_date")
        .collect()
    )
    assert [row.new_cases for row in panel] == [0, 2, 3, 6, 6, 7, 8, 0, 4, 3]
    assert [row.inverse_risk_metric for row in panel] == [0.5] * 7 + [None, None, 0.9]
    assert_rows(
        spark.table("worked.epidemic_transformed").drop("batch", "folder", "delivery"),
        [
            (day("2021-01-01"), 50, 0, 6400, 42, 0, 150, 17.5, 10, 24 / 7),
            (day("2021-02-01"), 0, 0, 1200, 53, 0, 0, None, None, 32 / 7),
        ],
    )


def test_matrix(spark, lake):
    assert read_csv_files(lake.path("cleaned-data/matrix/sheets"))[0] == [
        ["Date", "x1", "x2", "x3", "x4", "x5"],
        ["2022-01-01", "3.0", "4.0", "0.0", "12.0", ""],
        ["2022-02-01", "0.0", "0.0", "3.0", "4.0", "1.0"],
        ["2022-03-01", "1.0", "1.0", "", "1.0", "1.0"],
    ]
    assert read_csv_files(lake.path("transformed-data/matrix/sheets")) == [
        [
            ["Date", "x3", "x4"],
            ["2022-01-01", "0.0", "12.0"],
            ["2022-02-01", "3.0", "4.0"],
        ],
        [["Date", "x2"], ["2022-01-01", "7.0"]],
    ]
    labels = dict(
        spark.sql(
            "SELECT series_code, series_label FROM worked.matrix_dictionary"
        ).collect()
    )
    assert labels == {
        "x1": "one",
        "x2": None,
        "x3": "three-bis",
        "x4": "four",
        "x5": "five",
        "kept": "as before",
    }


def test_prices(lake):
    assert read_csv_files(lake.path("cleaned-data/price/sheets")) == [
        [
            ["Date", "Alpha", "B.X"],
            ["2023-01-03", "11.0", ""],
            ["2023-01-04", "21.0", "5.0"],
            ["2023-03-01", "31.0", ""],
        ]
    ]
    assert read_csv_files(lake.path("transformed-data/price/sheets")) == [
        [
            ["Date", "Alpha", "B.X"],
            ["2023-01-01", "11.0", "5.0"],
            ["2023-02-01", "", ""],
            ["2023-03-01", "31.0", ""],
        ]
    ]


def test_macro(lake):
    rows = [
        ["2020-01-01", "100.0", "3.5"],
        ["2020-02-01", "", "3.6"],
        ["2020-04-01", "90.0", ""],
    ]
    assert read_csv_files(lake.path("cleaned-data/macro/sheets")) == [
        [["DATE", "G", "U"], *rows]
    ]
    assert read_csv_files(lake.path("transformed-data/macro/sheets")) == [
        [["DATE", "Output", "U"], *rows]
    ]


def test_dated_output_is_sorted_by_month_with_nulls_last(spark, lake):
    part_files = sorted(Path(lake.path("transformed-data/dated")).rglob("*.parquet"))
    rows = [
        row
        for part_file in part_files
        for row in spark.read.parquet(str(part_file)).collect()
    ]
    assert [row.amount for row in rows] == [2, 3, 1, 4]
    assert [row.month_start for row in rows] == [
        day("2020-01-01"),
        day("2020-01-01"),
        day("2020-02-01"),
        None,
    ]
    assert_rows(
        spark.table("worked.dated_dictionary"),
        [("dated", 5, "A", 'a, "quoted"\nlabel')],
    )


def test_quarter_maps_to_its_last_month(spark, lake):
    query = "SELECT obs_date, month_start FROM worked.quarterly_cleaned JOIN worked.quarterly_transformed USING (row_no)"
    expected = [
        ("2010-12-31", "2010-12-01"),
        ("2010-03-31", "2010-03-01"),
        ("2010-05-20", "2010-05-01"),
    ]
    assert_rows(spark.sql(query), [map(day, pair) for pair in expected])


def test_search_rows_are_deduplicated_only_when_index_matches(spark, lake):
    assert_rows(
        spark.table("worked.search_transformed"),
        [(day("2023-01-01"), "tools", 50, 0, 0)],
    )


def test_features_are_built_from_lake_layers(spark, lake):
    assert command(lake, "features", "--benchmark", "AAA") == 0
    january_df = spark.table("worked.monthly_features").filter(
        "month_start = '2023-01-01'"
    )
    assert_rows(january_df, [(day("2023-01-01"), 6, 2, None, None, 12500, 50, 11)])
    assert spark.table("worked.feature_store").select("feed").distinct().count() == 5
    assert read_export(lake, "matrix").columns == [
        "month_start",
        "x2",
        "three-bis",
        "four",
    ]


def test_rerun_does_not_rewrite_incremental_layers(lake):
    def snapshot_layers() -> dict:
        files = fingerprint(lake.output_root)
        return {
            path: mtime
            for path, mtime in files.items()
            if not {"search", "reports"} & set(path.parts)
        }

    before = snapshot_layers()
    assert command(lake, "run", "all") == 0
    assert snapshot_layers() == before
    assert lake.spark.table("worked.run_reports").count() == 18


@pytest.mark.parametrize(
    "words",
    [["run", "no_such_job", "--input", "."], ["run", "all"], ["run", "--input", "."]],
)
def test_invalid_arguments_exit_without_writing_output(tmp_path, words):
    with pytest.raises(SystemExit) as exc_info:
        main([*words, "--output", str(tmp_path / "out")])
    assert exc_info.value.code == 2
    assert not (tmp_path / "out").exists()


def test_named_query_runs_on_directory_tree(spark, lake, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "series_quarantine",
                "--input",
                lake.input_root,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    quarantined_df = spark.read.parquet(capsys.readouterr().out.strip()).filter(
        "row_no IS NOT NULL"
    )
    assert_rows(quarantined_df, [("raw-data/dated/2020-03-01/a.csv", 2, "empty date")])


def test_query_writes_quarantine_under_output_root(spark, lake, tmp_path):
    assert (
        main(
            [
                "query",
                "series_file_cells",
                "--input",
                lake.input_root,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    (quarantine_path,) = tmp_path.rglob("quarantine")
    assert (
        spark.read.parquet(str(quarantine_path)).filter("reason = 'empty date'").count()
        == 1
    )
