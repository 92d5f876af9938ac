"""Tests for incremental jobs across runs: interruptions, restarts and recovery from invalid deliveries."""

from __future__ import annotations

import dataclasses
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from monthwise.plans.features.store import merge_deliveries
from monthwise.sources.lake import Lake
from tests.comparing import assert_rows
from tests.deliveries import DELIVERIES
from tests.failures import WRITE_FAILURE, with_failing_rows
from tests.files import write_files
from tests.odd_archive import day


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return dataclasses.replace(
        Lake.scratch(spark, write_files(tmp_path / "in", DELIVERIES)),
        output_root=str(tmp_path / "out"),
    )


def write_raw_files(lake: Lake, files: dict[str, str]) -> None:
    write_files(Path(lake.input_root) / "raw-data", files)


def problems(lake: Lake, job) -> list[tuple]:
    return sorted(
        tuple(row) for row in lake.ledger(job.name).problems().drop("run_no").collect()
    )


def test_feature_store_keeps_latest_delivery_and_is_unchanged_by_failed_merge(
    lake, frame
):
    def make_delivery_df(folder: str, *observations: tuple[str, float]):
        rows = [(folder, "G", day(date), amount) for date, amount in observations]
        return frame(
            rows, "folder string, series_code string, obs_date date, amount double"
        )

    merge_deliveries(
        lake,
        {
            "macro": make_delivery_df(
                "2023-02", ("2020-01-20", 3.0), ("2020-01-10", 2.0)
            )
        },
    )
    merge_deliveries(
        lake,
        {
            "macro": make_delivery_df(
                "2023-01", ("2020-01-01", 1.0), ("2019-12-31", 0.0)
            )
        },
    )
    with pytest.raises(WRITE_FAILURE):
        merge_deliveries(
            lake,
            {
                "macro": with_failing_rows(
                    make_delivery_df("2023-03", ("2020-01-01", 9.0))
                )
            },
        )
    name = f"{lake.table_prefix}feature_store"
    assert [
        column.name
        for column in lake.spark.catalog.listColumns(name)
        if column.isPartition
    ] == ["feed", "bucket"]
    assert_rows(
        lake.spark.table(name).drop("bucket"),
        [
            ("G", day("2020-01-01"), 2, "2023-02", "macro"),
            ("G", day("2019-12-01"), 0, "2023-01", "macro"),
        ],
    )
