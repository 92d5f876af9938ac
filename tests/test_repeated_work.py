"""Tests that results shared by several steps are computed only once. All test data is synthetic."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from monthwise.plans.features.store import get_feed_table, replace_deliveries
from monthwise.sources.keyed_table import KeyedTable
from monthwise.sources.lake import Lake
from monthwise.sources.typed_csv import CsvSchema, read_csv, write_batches
from monthwise.sources.wide_csv import WideSheets
from tests.comparing import assert_rows
from tests.deliveries import DELIVERIES
from tests.files import read_csv_files, write_files
from tests.odd_archive import day

JANUARY = day("2023-01-01")
FEBRUARY = day("2023-02-01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.scratch(spark, write_files(tmp_path, DELIVERIES))


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts row evaluations."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        row_counter.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()()), row_counter


def test_batch_overwrite_computes_input_once(spark, frame, tmp_path):
    schema = "batch date, file_name string"
    write_batches(frame([(JANUARY, "a"), (FEBRUARY, "a")], schema), str(tmp_path))
    df, row_counter = with_row_counter(frame([(JANUARY, "b")], schema))
    write_batches(df, str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), CsvSchema(schema)),
        [(JANUARY, "b"), (FEBRUARY, "a")],
    )
    assert row_counter.value == 1


def test_empty_input_and_null_batches_do_not_overwrite_existing_batches(
    spark, frame, tmp_path
):
    schema = "batch date, file_name string"
    first_rows = [(JANUARY, "a"), (None, "a")]
    second_rows = [(None, "b"), (None, "b"), (FEBRUARY, "c")]
    for rows in (first_rows, second_rows, []):
        write_batches(frame(rows, schema), str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), CsvSchema(schema)), first_rows + second_rows
    )


def test_fallbacks_for_retracted_values_are_looked_up_once(lake, frame):
    def merge(candidates: list[tuple], deliveries: list[tuple]) -> list[float]:
        """Merge the deliveries and return the amounts computed only to identify their partitions."""
        df = frame(candidates, "delivery string, ticker string, midpoint double")
        layer_df = df.selectExpr(
            "*",
            "delivery AS file_name",
            "date(NULL) AS batch",
            "date'2023-01-01' AS month_start",
        )
        with mock.patch.object(
            KeyedTable,
            "partitions_of",
            autospec=True,
            side_effect=KeyedTable.partitions_of,
        ) as spy:
            replace_deliveries(
                lake,
                "price",
                layer_df,
                frame(deliveries, "delivery string, republished boolean"),
            )
        return sorted(
            row.amount for call in spy.call_args_list for row in call.args[1].collect()
        )

    older_rows = [("1", "A", 1.0), ("1", "A", 1.0), ("1", None, 2.0), ("1", "B", None)]
    first_amounts = merge(
        [*older_rows, ("2", "A", 3.0), ("2", "B", 4.0)], [("1", False), ("2", False)]
    )
    second_amounts = merge([*older_rows, ("2", "C", 5.0)], [("2", True)])
    assert_rows(
        get_feed_table(lake, "price").read().select("series_code", "amount"),
        [("A", 1), (None, 2), ("C", 5)],
    )
    assert (first_amounts, second_amounts) == ([], [3, 4, 5])


@pytest.mark.parametrize("session", ["spark", "tight"])
def test_sheets_with_the_same_values_are_rendered_once(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    array_exprs = [
        "sequence(date'2023-01-01', date'2023-05-30') AS dates",
        "array_repeat(double(id), 150) AS amounts",
    ]
    series_df = spark.range(2).selectExpr(
        "id div 2 AS sheet", "'S' || id AS code", *array_exprs
    )
    sheets = WideSheets(["sheet"], "code", ["code"])
    layout = sheets.layout(series_df)
    counted_df, row_counter = with_row_counter(layout.series)
    # The row counter hides from the planner that each sheet's series are already in one partition.
    layout = layout._replace(series=counted_df.repartition(layout.tasks, "sheet"))
    sheets.write(layout, f"{tmp_path}/first", copies={f"{tmp_path}/second": sheets})
    parts = read_csv_files(tmp_path / "first")
    assert [len(part) for part in parts] == ([101, 51] if layout.crowded else [151])
    assert read_csv_files(tmp_path / "second") == parts
    assert row_counter.value == 2
