"""Table-driven tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from delaylab.functions import calendar
from delaylab.functions.numbers import try_parse_number
from tests.support import assert_rows_equal, make_df


def assert_expression_results(spark, schema, expression, cases):
    """Assert that the expression returns the expected value for each ``(*inputs, expected)`` case."""
    input_df = make_df(spark, schema, [case[:-1] for case in cases])
    assert_rows_equal(
        input_df.select("*", expression(*map(F.col, input_df.columns)).alias("result")),
        cases,
    )


def test_part_of_day_changes_on_hour_boundaries(spark):
    times_by_part = {
        None: [None],
        "Night": [-50, 0, 459, 2300, 2400, 2530],
        "Morning": [500, 1159, 1199],
        "Afternoon": [1200, 1759],
        "Evening": [1800, 2259],
    }
    assert_expression_results(
        spark,
        "hhmm int",
        calendar.part_of_day,
        [(hhmm, part) for part in times_by_part for hhmm in times_by_part[part]],
    )


def test_season_defaults_to_autumn_for_invalid_months(spark):
    months = {
        "Winter": [12, 1, 2],
        "Spring": [3, 5],
        "Summer": [6, 8],
        "Autumn": [9, 11, 0, 13, None],
    }
    assert_expression_results(
        spark,
        "month int",
        calendar.season,
        [(month, season) for season in months for month in months[season]],
    )


def test_weekend_is_days_six_and_seven(spark):
    assert_expression_results(
        spark,
        "day int",
        calendar.is_weekend,
        [(None, 0), (0, 0), (1, 0), (5, 0), (6, 1), (7, 1), (8, 0)],
    )


def test_flight_date_key_skips_null_components(spark):
    cases = [(10, 5, "10-5"), (None, 5, "5"), (5, None, "5"), (None, None, "")]
    assert_expression_results(
        spark, "month int, day int", calendar.flight_date_key, cases
    )
    assert_expression_results(
        spark,
        "month int, day int, year int",
        calendar.flight_date_key,
        [(10, 5, 1987, "1987-10-5")],
    )


def test_calendar_date_returns_null_for_invalid_dates(spark):
    cases = [
        (2000, 2, 29, date(2000, 2, 29)),
        (1900, 2, 29, None),
        (1582, 10, 10, date(1582, 10, 10)),
    ]
    cases += [(0, 1, 1, None), (10_000, 1, 1, None), (2007, 13, 1, None)]
    cases += [(2**31 - 1, 1, 1, None), (2007, 1, None, None)]
    assert_expression_results(
        spark, "year int, month int, day int", calendar.calendar_date, cases
    )


def test_clock_minutes_returns_null_for_invalid_times(spark):
    cases = [
        (1, 1),
        (1259, 779),
        (2400, 1440),
        (0, None),
        (575, None),
        (2401, None),
        (None, None),
    ]
    assert_expression_results(spark, "hhmm int", calendar.clock_minutes, cases)


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            [
                ("5", 5),
                (" +007 ", 7),
                ("12.7", 12),
                ("-12.7", -12),
                ("1e2", 100),
                ("2147483647.9", 2**31 - 1),
            ],
        ),
        (
            "int",
            [
                (text, None)
                for text in ("NA", "", None, "NaN", "-inf", "2147483648", "1e999")
            ],
        ),
        (
            "double",
            [
                (".5", 0.5),
                ("5.", 5.0),
                ("nAn", math.nan),
                ("-Inf", -math.inf),
                (" +infinity", math.inf),
            ],
        ),
        (
            "double",
            [
                (text, None)
                for text in ("5 min", "1d", "0x1p3", "\t5", "5\n", "-nan", ".")
            ],
        ),
    ],
)
def test_try_parse_number_returns_null_for_invalid_input(spark, data_type, cases):
    assert_expression_results(
        spark, "text string", lambda text: try_parse_number(text, data_type), cases
    )
