"""Tests for column expressions. The malformed dates, numbers and JSON are synthetic."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from shelfcast.functions.arrays import array_where
from shelfcast.functions.dates import (
    calendar_fields,
    is_unreadable_date,
    parse_date,
    utc_clock,
)
from shelfcast.functions.numbers import finite_or_null, finite_sum, log_sales, ratio
from shelfcast.functions.predicates import on_dates
from shelfcast.functions.text import (
    csv_field_count,
    json_integer,
    parse_field,
    sql_literal,
)
from shelfcast.sources.feeds import DOUBLE, INT

VALUE = "value"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, frame, configure):
    """Return a helper that evaluates an expression over a list of values, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expr(expr, values, data_type="string"):
        return [
            row[0]
            for row in frame([[value] for value in values], f"{VALUE} {data_type}")
            .select(expr)
            .collect()
        ]

    return evaluate_expr


def test_parse_date_accepts_loosely_formatted_dates(evaluate):
    texts = [
        "2023-03-07",
        "2023-3-7",
        " 2023-03-07\t",
        "2023-03-07T23:30:00-05:00",
        "2023-03-07 or so",
    ]
    assert set(evaluate(parse_date(col(VALUE)), texts)) == {date(2023, 3, 7)}


def test_parse_date_defaults_partial_dates_to_first_day(evaluate):
    assert evaluate(parse_date(col(VALUE)), ["2023", "2023-3"]) == [
        date(2023, 1, 1),
        date(2023, 3, 1),
    ]


def test_parse_date_returns_null_for_invalid_dates(evaluate):
    invalid_dates = [
        "2023-02-30",
        "2023-13-01",
        "2023-003-07",
        "2023-03-",
        "2023-03 x",
        "2023-03-07x",
    ]
    invalid_years = [
        "23-03-07",
        "20230-03-07",
        "20230307",
        "+2023-03-07",
        "-2023-03-07",
        "    -2023-03-07",
    ]
    texts = [*invalid_dates, *invalid_years, "07.03.2023", "n/a", " "]
    assert set(evaluate(parse_date(col(VALUE)), texts)) == {None}
    assert all(evaluate(is_unreadable_date(col(VALUE)), texts))


def test_missing_date_is_not_flagged_as_unparseable(evaluate):
    assert evaluate(is_unreadable_date(col(VALUE)), [None, ""]) == [False, False]


def test_weeks_start_on_sunday(evaluate):
    fields = array(*calendar_fields(VALUE).values())
    dates = [date(2023, 12, 31), date(2024, 1, 6), None]
    assert evaluate(fields, dates, "date") == [[1, 12, 2023], [7, 1, 2024], [None] * 3]


def test_utc_clock_ignores_session_time_zone(evaluate):
    timestamp = datetime(2023, 12, 31, 23, 59, 59, 999_999, UTC)
    assert evaluate(utc_clock(VALUE).cast("string"), [timestamp], "timestamp") == [
        "2023-12-31 23:59:59"
    ]


def test_non_finite_numbers_are_treated_as_null(evaluate):
    values = [math.nan, math.inf, -math.inf, None]
    assert evaluate(finite_or_null(VALUE), [*values, -2.0], "double") == [
        None,
        None,
        None,
        None,
        -2.0,
    ]
    assert evaluate(finite_sum(VALUE), values, "double") == [0.0]


def test_log_sales_requires_finite_value_above_minus_one(evaluate):
    targets = evaluate(
        log_sales(VALUE), [-14.0, -1.0, -0.5, 0.0, math.inf, math.nan], "double"
    )
    assert targets == [None, None, pytest.approx(math.log(0.5)), 0.0, None, None]


def test_ratio_requires_positive_denominator(evaluate):
    assert evaluate(ratio(lit(6), VALUE), [4, 0, -2, None], "int") == [
        1.5,
        None,
        None,
        None,
    ]


def test_parse_field_returns_null_for_invalid_numbers(evaluate):
    texts = ["+7", "1.0", "1e2", "2147483648", "True", "12,5", "7d", "NaN"]
    assert evaluate(parse_field(col(VALUE), INT), texts) == [7, *[None] * 7]
    assert evaluate(parse_field(col(VALUE), DOUBLE), texts) == [
        7,
        1,
        100,
        2**31,
        *[None] * 4,
    ]


def test_csv_field_count_ignores_quoted_commas(evaluate):
    lines = ["a", ",", '"a,b",c', '"a"",""b",c,', f'"{"x," * 100_000}"']
    assert evaluate(csv_field_count(col(VALUE)), lines) == [1, 2, 2, 3, 1]


def test_json_integer_extracts_only_top_level_integers(evaluate):
    documents = [
        '{"n": 3}',
        '{"n": "3"}',
        '{"n": 3.5}',
        '{"n": true}',
        '{"a": {"n": 3}}',
        '{"n": 3',
        "[3]",
        None,
    ]
    assert evaluate(json_integer(VALUE, "n"), documents) == [3, *[None] * 7]


def test_sql_literal_escapes_quotes_and_backslashes(evaluate):
    assert evaluate(F.expr(sql_literal("it's \\n\\")), [""]) == ["it's \\n\\"]


def test_on_dates_is_null_safe(evaluate):
    dates = [date(2024, 1, 1), date(2024, 1, 2), None]
    assert evaluate(on_dates(VALUE, ["2024-01-01", None]), dates, "date") == [
        True,
        False,
        True,
    ]
    assert evaluate(on_dates(VALUE, ["2024-01-01"]), dates, "date") == [
        True,
        False,
        False,
    ]
    assert evaluate(on_dates(VALUE, []), dates, "date") == [False] * 3


def test_array_where_filters_values_by_condition(evaluate):
    filtered_array = array_where(
        (col(VALUE) > threshold, lit(threshold)) for threshold in (2, 1)
    )
    assert evaluate(filtered_array, [3, 2, None], "int") == [[2, 1], [1], []]
