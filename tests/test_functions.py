from __future__ import annotations

import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from monthwise.functions import csv_text, dates, numbers, text
from tests.odd_archive import day


@pytest.fixture(scope="module")
def apply(frame):
    """``apply(expr, values)`` evaluates an expression over column ``x`` for each value."""
    return lambda expr, values, data_type="string": [
        row[0]
        for row in frame([(value,) for value in values], f"x {data_type}")
        .select(expr)
        .collect()
    ]


def test_try_iso_date_accepts_only_iso_dates_with_optional_padding(apply):
    assert apply(dates.try_iso_date("x"), ["2020-02-29", "2020-2-9"]) == [
        day("2020-02-29"),
        day("2020-02-09"),
    ]
    invalid = [
        "2021-02-29",
        "2020",
        "2020-01",
        "20-01-01",
        "0000-01-01",
        "2020-01-01 ",
        "2020-01-01\n",
        "",
        None,
    ]
    assert set(apply(dates.try_iso_date("x"), invalid)) == {None}


def test_quarter_parses_to_its_last_day(apply):
    actual = apply(
        dates.quarter_end("x"),
        ["2010Q1", "2010Q2", "2010Q3", "2010Q4", "2010-5-20", ""],
    )
    assert actual == [
        *map(
            day, ["2010-03-31", "2010-06-30", "2010-09-30", "2010-12-31", "2010-05-20"]
        ),
        None,
    ]


def test_slash_separated_dates_parse_month_first(apply):
    headers = ["3/1/2022", "03/01/2022", "2022-03-01 00:00:00", "1 Mar 2022"]
    assert (
        apply(dates.parse_any_date("x", ["d MMM yyyy"]), headers)
        == [day("2022-03-01")] * 4
    )


@pytest.mark.parametrize(
    ("parse", "bad"),
    [
        (dates.parse_iso_date, "3/1/2022"),
        (dates.quarter_end, "2010Q5"),
        (dates.parse_any_date, "Total"),
    ],
)
def test_strict_parsers_include_invalid_value_in_error(apply, parse, bad):
    with pytest.raises(SparkRuntimeException, match=f"unreadable date: {bad}"):
        apply(parse("x"), ["2020-01-01", bad])


def test_calendar_date_ignores_utc_offset(apply):
    timestamps = ["2023-01-31T23:30:00-08:00", "2023-01-31 00:00:00+09:00", "2023-1-31"]
    assert apply(dates.format_date(dates.calendar_date("x")), timestamps) == [
        "2023-01-31",
        "2023-01-31",
        None,
    ]


def test_month_arithmetic_ignores_days(apply):
    start = F.lit(day("2022-12-31"))
    assert apply(
        dates.calendar_months_between("x", start), [day("2023-02-01")], "date"
    ) == [2]
    assert apply(dates.month_range(start, "x"), [day("2023-01-15")], "date") == [
        [day("2022-12-01"), day("2023-01-01")]
    ]


def test_parse_decimal_accepts_only_finite_decimals(apply):
    assert apply(numbers.parse_decimal("x"), ["1", "-.5", "+3.", "1e2", " 4 "]) == [
        1,
        -0.5,
        3,
        100,
        4,
    ]
    assert set(
        apply(
            numbers.parse_decimal("x"),
            ["", ".", "NaN", "inf", "1e999", "1d", "0x10", "1,5", None],
        )
    ) == {None}


def test_censored_values_are_imputed(apply):
    assert apply(
        numbers.decode_censored("x", {"<5,000.00": 2500}), ["<5,000.00", "7", "N/A"]
    ) == [2500, 7, None]


def test_nan_and_non_finite_values_convert_to_null(apply):
    values = [1.0, math.nan, -math.inf, None]
    assert apply(numbers.nan_to_null("x"), values, "double") == [
        1,
        None,
        -math.inf,
        None,
    ]
    assert apply(numbers.non_finite_to_null("x"), values, "double") == [
        1,
        None,
        None,
        None,
    ]


def test_row_arithmetic_skips_nulls(frame):
    result_df = frame(
        [(10.0, 40.0), (None, 5.0), (3.0, 0.0), (None, None)], "a double, b double"
    ).select(
        numbers.row_mean("a", "b"),
        *numbers.row_min_max("a", "b"),
        numbers.zero_filled_difference("a", "b"),
        numbers.percent_of("a", "b"),
    )
    assert list(map(tuple, result_df.collect())) == [
        (25, 10, 40, -30, 25),
        (5, 5, 5, -5, None),
        (1.5, 0, 3, 3, None),
        (None, None, None, 0, None),
    ]


def test_key_normalization_and_qualification(frame, apply):
    assert apply(text.normalize_key("x"), ["öst ", None]) == ["ÖST ", None]
    assert apply(text.normalize_key("x", upper=False), [7], "int") == ["7"]
    sites_df = frame(
        [("shop", "Tools"), ("shop", None), ("other", "All")],
        "site string, segment string",
    )
    assert [
        row[0]
        for row in sites_df.select(
            text.qualify_key("site", "segment", "shop")
        ).collect()
    ] == [
        "shop-Tools",
        "shop-",
        "other",
    ]


def test_route_by_path_uses_first_matching_rule(apply):
    rules = {"cases": "first", "doses": "second"}
    assert apply(text.route_by_path("x", rules), ["doses_cases", "doses", "Cases"]) == [
        "first",
        "second",
        None,
    ]
    assert apply(text.route_by_path("x", rules, ignore_case=True), ["Cases"]) == [
        "first"
    ]


CSV_FIELD_STRATEGY = st.text(st.sampled_from('a,"\r\n é\\'), max_size=5)
CSV_FILE_STRATEGY = st.lists(
    st.lists(CSV_FIELD_STRATEGY, min_size=2, max_size=4), max_size=4
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(CSV_FILE_STRATEGY, min_size=20, max_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parser_round_trips_python_csv_output(apply, files, quoting):
    def to_csv(rows: list[list[str]]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(rows)
        return buffer.getvalue()

    assert (
        apply(
            F.transform(csv_text.split_csv_records("x"), csv_text.csv_fields),
            map(to_csv, files),
        )
        == files
    )


def test_split_csv_records_skips_blank_lines_and_bom(apply):
    assert apply(
        csv_text.split_csv_records("x"), ["\N{BYTE ORDER MARK}a,b\r\n\r\n \t\n,\n"]
    ) == [["a,b", ","]]


def test_long_fields_round_trip_through_csv_escaping(apply):
    field = 'a "b", ' * 100_000
    record = F.concat(csv_text.escape_csv_field("x"), F.lit(",1" * 100_000))
    assert apply(csv_text.csv_fields(csv_text.first_csv_record(record)), [field]) == [
        [field, *["1"] * 100_000]
    ]
