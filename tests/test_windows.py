"""Tests for window operators, with and without group splitting, against pure Python reference implementations."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from monthwise.execution import small_frame
from monthwise.operators import windows
from monthwise.operators.skew import SLICE_COL, has_hot_key, slice_rows
from tests.comparing import assert_rows
from tests.odd_archive import day

_random = random.Random(7)
ROWS = [
    (
        _random.choice(["hot"] * 6 + ["a", "b", None]),
        t,
        _random.choice([None] * 4 + [1, 1, 2, 5]),
    )
    for t in range(60)
]
GROUPS = [[row for row in ROWS if row[0] == key] for key in ("hot", "a", "b", None)]

parametrize_split = pytest.mark.parametrize("split", [False, True])


@pytest.fixture(scope="module")
def table(spark):
    # Use enough shuffle partitions that a slice has fewer rows than the window frame.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    return small_frame(session, ROWS[::-1], "key string, t int, v int")


def test_hot_key_must_exceed_both_size_and_skew_thresholds(spark, tight):
    skewed_key = "IF(id < 400, 0, id) AS key"
    uniform_key = "id % 10 AS key"
    assert has_hot_key(tight.range(1000).selectExpr(skewed_key), ["key"])
    assert not has_hot_key(tight.range(1000).selectExpr(uniform_key), ["key"])
    assert not has_hot_key(spark.range(1000).selectExpr(skewed_key), ["key"])
    assert not has_hot_key(tight.range(0).selectExpr(skewed_key), ["key"])


def test_slices_are_balanced_when_all_rows_share_a_key(spark):
    counts_df = (
        slice_rows(spark.range(8000).selectExpr("'hot' AS key", "id"), ["key"], ["id"])
        .groupBy(SLICE_COL)
        .count()
    )
    assert [1400 < row["count"] < 2600 for row in counts_df.collect()] == [True] * 4


@parametrize_split
def test_deltas_and_rolling_means(table, split):
    expected = []
    for group in GROUPS:
        values = [value for _, _, value in group]
        for i, row in enumerate(group):
            window_values = [t for _, t, _ in group[max(i - 4, 0) : i + 1]]
            delta = None if row[2] is None else row[2] - ((i and values[i - 1]) or 0)
            expected.append(
                (
                    *row,
                    delta,
                    sum(window_values) / 5 if len(window_values) == 5 else None,
                    group[0][1],
                )
            )

    groups = windows.OrderedGroups(table, ["key"], ["t"], 4, split)
    df = groups.rows.withColumn(
        "delta", windows.cumulative_to_delta("v", groups.window)
    )
    df = df.withColumn("mean", windows.rolling_mean("t", groups.window, 5))
    assert_rows(
        groups.finish(groups.with_group_minimum(df, "start", F.col("t"))), expected
    )


@parametrize_split
def test_number_rows(table, split):
    expected = [
        (*row, len(group) - i, len(group))
        for group in GROUPS
        for i, row in enumerate(group)
    ]
    assert_rows(
        windows.number_rows(table, ["key"], [F.desc("t")], "place", "size", split),
        expected,
    )


@parametrize_split
def test_forward_fill(table, split):
    def fill_from_previous(previous_row: tuple, row: tuple) -> tuple:
        return row if row[2] is not None else (*row[:2], previous_row[2])

    expected = [
        row
        for group in GROUPS
        for row in itertools.accumulate(group, fill_from_previous)
    ]
    assert_rows(windows.forward_fill(table, ["key"], ["t"], ["v"], split), expected)


@parametrize_split
def test_change_history(table, split):
    expected = []
    for group in GROUPS:
        change_rows = [
            next(run) for _, run in itertools.groupby(group, lambda row: row[2])
        ]
        end_times = [t for _, t, _ in change_rows[1:]] + [None]
        expected += [
            (key, v, t, i + 1, end_times[i])
            for i, (key, t, v) in enumerate(change_rows)
        ]
    assert_rows(windows.build_change_history(table, ["key"], "t", "v", split), expected)


def test_fill_calendar_forward_fills_missing_periods(frame):
    df = frame(
        [
            ("a", day("2020-12-01"), 1),
            ("a", day("2021-02-01"), 2),
            ("b", day("2021-06-01"), 3),
        ],
        "k string, t date, v int",
    )
    assert_rows(
        windows.fill_calendar(df, ["k"], "t", "month"),
        [*[(*row, False) for row in df.collect()], ("a", day("2021-01-01"), 1, True)],
    )
    assert windows.fill_calendar(df, ["k"], "t", "day").count() == 64


def test_quantile_buckets_are_exact_at_boundaries(frame):
    ranks = [
        (rank, total)
        for total in (1, 2, 4, 101, 250, 301)
        for rank in range(1, total + 1)
    ]
    expected = [
        (
            rank,
            total,
            math.ceil(Fraction(100 * (rank - 1), total - 1)) - 1 if rank > 1 else 0,
        )
        for rank, total in ranks
    ]
    assert_rows(
        frame(ranks, "r bigint, n bigint").withColumn(
            "bucket", windows.quantile_bucket("r", "n")
        ),
        expected,
    )
