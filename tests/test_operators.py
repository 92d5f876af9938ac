from __future__ import annotations

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from monthwise.execution import small_frame
from monthwise.operators import aggregates, columns, filters, joins, labels, reshape
from tests.comparing import assert_rows, get_physical_plan
from tests.odd_archive import day


def test_rename_columns_renames_simultaneously_and_rejects_collisions(frame):
    df = frame([(1, 2)], "a int, b int")
    assert columns.rename_columns(df, {"a": "b", "b": "c", "absent": "d"}).columns == [
        "b",
        "c",
    ]
    with pytest.raises(ValueError, match="more than one column"):
        columns.rename_columns(df, {"a": "B"})


def test_missing_columns_are_filled_with_null(frame):
    assert_rows(
        columns.select_or_null(frame([(1, 2)], "a int, b int"), "c date, a string"),
        [(None, "1")],
    )
    assert_rows(
        columns.union_feeds([frame([(1,)], "a int"), frame([(2, 3)], "b int, a int")]),
        [(1, None), (3, 2)],
    )


def test_filters_handle_nulls(frame):
    df = frame(
        [("a", 1), ("a", None), ("b", None), (None, None)], "key string, value int"
    )
    assert filters.keep_values(df, "key", ["a"]).count() == 2
    assert_rows(filters.exclude_values(df, "key", ["a"]), [("b", None), (None, None)])
    assert filters.exclude_values(df, "key", []).count() == 4
    assert_rows(
        filters.require_values(df, ["value"], F.col("key") == "a"),
        [("a", 1), ("b", None), (None, None)],
    )


def test_lookback_start_is_clamped_to_end_of_shorter_month(frame):
    df = frame(
        [
            (day(text),)
            for text in ("2023-02-27", "2023-02-28", "2023-05-31", "2023-06-01")
        ],
        "t date",
    )
    assert_rows(
        filters.filter_lookback_window(df, "t", day("2023-05-31"), 3),
        [(day("2023-02-28"),), (day("2023-05-31"),)],
    )


def test_joins_are_null_safe_and_preserve_duplicates(frame):
    facts_df = frame([("a", 1), (None, 2), ("z", 3)], "key string, fact int")
    places_df = frame([("a", "x"), ("a", "y"), (None, "n")], "key string, place string")
    matched_rows = [("a", 1, "x"), ("a", 1, "y"), (None, 2, "n")]
    assert_rows(
        joins.enrich(facts_df, places_df, ["key"]), [*matched_rows, ("z", 3, None)]
    )
    assert_rows(joins.enrich_required(facts_df, places_df, ["key"]), matched_rows)
    assert_rows(
        joins.keep_matching(facts_df, places_df, ["key"]), [("a", 1), (None, 2)]
    )
    assert_rows(joins.drop_matching(facts_df, places_df, ["key"]), [("z", 3)])


def test_aqe_splits_skewed_partition_in_join_with_own_aggregate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = session.range(0, 30_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = joins.enrich(facts_df, facts_df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("hot_sizes", [(60, 2), (2, 60), (20, 20), (80, 0), (0, 80)])
def test_salted_full_join_matches_unsalted_result(tight, hot_sizes):
    def make_skewed_rows(num_hot_rows: int, seed: int) -> list[tuple]:
        keys = [None] * num_hot_rows + random.Random(seed).choices("abcdefgh", k=8)
        return [(key, index // 2) for index, key in enumerate(keys)]

    left = make_skewed_rows(hot_sizes[0], 1)
    right = make_skewed_rows(hot_sizes[1], 2)
    expected = [
        (key, a, b) for key, a in left for right_key, b in right if key == right_key
    ]
    expected += [(key, a, None) for key, a in left if key not in dict(right)]
    expected += [(key, None, b) for key, b in right if key not in dict(left)]
    merged_df = joins.merge_panels(
        small_frame(tight, left, "k string, a int"),
        small_frame(tight, right, "k string, b int"),
        ["k"],
    )
    assert "_salt" in get_physical_plan(merged_df)
    assert_rows(merged_df, expected)


def test_as_of_join_never_looks_ahead_or_across_keys(frame):
    facts_df = frame(
        [("a", 1), ("a", 2), ("a", 2), ("a", 9), ("b", 9)], "key string, t int"
    )
    history_df = frame(
        [("a", 2, 0.5), ("a", 5, None), ("a", 10, 0.9)],
        "key string, since int, value double",
    )
    assert_rows(
        joins.as_of_join(facts_df, history_df, ["key"], "t", "since"),
        [
            ("a", 1, None, None),
            ("a", 2, 2, 0.5),
            ("a", 2, 2, 0.5),
            ("a", 9, 5, None),
            ("b", 9, None, None),
        ],
    )


def test_cross_section_stats_count_each_entity_once(frame):
    readings = [
        (1, "a", 10.0),
        (1, "a", 14.0),
        (1, "b", 0.0),
        (1, "c", None),
        (1, None, 99.0),
        (2, "a", None),
    ]
    stats_df = aggregates.cross_section_stats(
        frame(readings, "t int, id string, v double"), ["t"], "id", ["v"]
    )
    assert_rows(stats_df, [(1, 6, 0, 12)])


def test_all_null_group_has_zero_sum_and_null_mean(frame):
    df = frame([("a", None, None), (None, 1, 1.0)], "key string, n bigint, rate double")
    assert_rows(
        aggregates.roll_up_entities(df, ["key"], ["n"], ["rate"]), [("a", 0, None)]
    )


def test_period_snapshot_takes_last_non_null_value_per_column(frame):
    rows = [
        (day("2021-01-30"), 9, 100, 40),
        (day("2021-01-31"), None, None, 50),
        (day("2021-01-31"), 2, None, 45),
    ]
    df = frame(rows, "t date, line int, a int, b int").withColumn("size", F.lit(10))
    assert_rows(
        aggregates.period_snapshot(df, [], "t", ["line"], ["a", "b"], ["size"]),
        [(day("2021-01-01"), 100, 50, 30)],
    )


def test_keep_first_returns_entire_row_regardless_of_partitioning(frame):
    df = frame(
        [("a", 3, 1.0), ("a", 1, None), (None, 5, 2.0), (None, 4, 3.0)],
        "key string, line int, v double",
    )
    for num_partitions in (1, 3):
        deduped_df = aggregates.keep_first(
            df.repartition(num_partitions), ["key"], ["line"], F.count("*").alias("n")
        )
        assert_rows(deduped_df, [("a", 1, None, 2), (None, 4, 3, 2)])


def test_pivot_inverts_unpivot_with_special_characters_in_column_names(frame):
    wide_df = frame(
        [(1, 1.0, None), (2, 3.0, 4.0)], "t int, `B.X` double, `it's` double"
    )
    long_df = reshape.unpivot_measures(wide_df, ["t"], ["B.X", "it's"], "series")
    pivoted_df = reshape.pivot_series(long_df, ["t"], "series", "amount")
    assert long_df.count() == 3
    assert pivoted_df.columns == wide_df.columns
    assert_rows(pivoted_df, wide_df.collect())


def test_pivot_rejects_duplicates_and_too_many_columns(spark, frame):
    with pytest.raises(SparkRuntimeException, match="repeated entry: 1 a"):
        reshape.pivot_series(
            frame([(1, "a", 1.0)] * 2, "t int, s string, v double"), ["t"], "s", "v"
        ).collect()
    with pytest.raises(ValueError, match="over 10000 values"):
        reshape.pivot_series(
            spark.range(10_001).selectExpr("1 AS t", "string(id) AS s", "id"),
            ["t"],
            "s",
            "id",
        )


def test_align_series_reindexes_each_series_to_scope_dates(frame):
    df = frame(
        [("f", "g", 3, 9.0), ("f", "bare", None, None), ("gone", "g", 1, 1.0)],
        "f string, s string, t int, v double",
    )
    aligned_df = reshape.align_series(
        df, frame([("f", [1, 3])], "f string, dates array<int>"), ["f"], ["s"], "t", "v"
    )
    assert_rows(
        aligned_df, [("f", "g", [1, 3], [None, 9]), ("f", "bare", [1, 3], [None, None])]
    )


def test_transpose_preserves_series_order_across_chunks(spark):
    series_df = spark.range(1, 401).selectExpr(
        "'f' AS f", "id", "array(7, 8) AS dates", "array(double(id), NULL) AS amounts"
    )
    transposed_df = reshape.transpose_to_date_rows(
        series_df.repartition(3), ["f"], "id", "t", "amounts"
    )
    assert_rows(transposed_df, [("f", 7, list(range(1, 401))), ("f", 8, [None] * 400)])


def test_sorting_puts_nulls_last(frame):
    assert [
        row.t
        for row in reshape.sort_panel(
            frame([(2,), (None,), (1,)], "t int"), ["t"]
        ).collect()
    ] == [1, 2, None]


def test_column_names_are_unique_ignoring_case(frame):
    names = {
        "a": "Same",
        "b": "SAME",
        "c": "Same [a]",
        "d": "date",
        "e": "two\nlines",
        "f": "Alone [real]",
    }
    named_df = labels.assign_column_names(
        frame(names.items(), "code string, series_name string"), [], "code", "Date"
    )
    assert {row.code: row.column_name for row in named_df.collect()} == {
        "a": "Same [a]",
        "b": "SAME [b]",
        "c": "Same [a] [c]",
        "d": "date [d]",
        "e": "two\nlines",
        "f": "Alone [real]",
    }
