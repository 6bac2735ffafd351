"""Edge case tests for column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import array

from starweigh.functions import catalog, dates, ratings, statistics
from starweigh.functions.text import split_fixed
from starweigh.session import create_small_dataframe
from tests.sites import utc_datetime


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column x maps each dict key to its value."""

    def assert_expression(expression, data_type, expected):
        df = create_small_dataframe(
            spark, [(value,) for value in expected], f"x {data_type}"
        )
        assert [row[0] for row in df.select(expression).collect()] == list(
            expected.values()
        )

    return assert_expression


def test_noon_rounds_to_next_day_before_and_after_epoch(check):
    expected = {
        946_727_999: date(2000, 1, 1),
        946_728_000: date(2000, 1, 2),
        -43_201: date(1969, 12, 31),
        -43_200: date(1970, 1, 1),
        None: None,
    }
    check(dates.round_to_nearest_day("x"), "bigint", expected)


def test_calendar_periods_use_the_unrounded_utc_time(check):
    last_second_of_2020 = 1_609_459_199
    check(
        dates.utc_year("x"),
        "bigint",
        {last_second_of_2020: 2020, last_second_of_2020 + 1: 2021},
    )
    check(
        dates.period_start("x", "week"),
        "bigint",
        {last_second_of_2020: date(2020, 12, 28)},
    )
    check(dates.period_start("x", "quarter"), "bigint", {-1: date(1969, 10, 1)})


def test_format_utc_timestamp_ignores_local_dst_gap(check):
    expected = {
        1_615_689_000: "2021-03-14 02:30:00",
        -1: "1969-12-31 23:59:59",
        None: None,
    }
    check(dates.format_utc_timestamp("x"), "bigint", expected)


def test_timestamp_ceil_and_floor_to_seconds(check):
    check(
        dates.seconds_ceil("x"),
        "timestamp",
        {utc_datetime(-1.5): -1, utc_datetime(2): 2, utc_datetime(2.1): 3},
    )
    check(
        dates.seconds_floor("x"),
        "timestamp",
        {utc_datetime(-1.5): -2, utc_datetime(2.9): 2},
    )


def test_genre_parsing_preserves_case_and_whitespace(check):
    check(
        catalog.primary_genre("x"),
        "string",
        {"A|B": "A", " a": " a", "|B": "", None: None},
    )
    check(
        catalog.parse_genres("x"),
        "string",
        {"B||A|B| A": ["B", "A", " A"], "": [], None: []},
    )


def test_release_year_is_parsed_only_from_title_suffix(check):
    year_by_title = {"A (1984)": 1984, "A (1984) (2001)  ": 2001, "(0042)": 42}
    unmatched_titles = [
        "A (1984) B",
        "A (198)",
        "A (１984)",
        "A (1984)\n",
        "A (1984)\t",
        None,
    ]
    check(
        catalog.release_year("x"),
        "string",
        year_by_title | dict.fromkeys(unmatched_titles),
    )


def test_split_fixed_pads_missing_fields_and_keeps_remainder(check):
    expected = {
        "3::A::B::C": ["3", "A", "B::C"],
        "4::S": ["4", "S", ""],
        "1:::a": ["1", ":a", ""],
    }
    check(array(*split_fixed("x", "::", 3)), "string", expected)
    check(array(*split_fixed("x", ".", 2)), "string", {"ab.c.d": ["ab", "c.d"]})


def test_rating_scale(check):
    check(
        ratings.is_finite("x"),
        "double",
        {-1.0: True, math.nan: False, -math.inf: False},
    )
    check(
        ratings.is_on_scale("x"),
        "double",
        {0.5: True, 5.0: True, 0.0: False, 3.25: False},
    )
    check(
        ratings.clip_to_scale("x"),
        "double",
        {-2.0: 0.5, 3.1: 3.1, 7.0: 5.0, None: None},
    )


def test_statistics_skip_nulls(spark):
    df = create_small_dataframe(spark, [(3.0,), (-4.0,), (None,)], "x double")
    actual = df.agg(
        statistics.root_mean_square("x"), statistics.shrunken_mean("x", 2)
    ).first()
    assert tuple(actual) == pytest.approx((math.sqrt(12.5), -0.25))
