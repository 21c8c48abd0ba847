"""Tests for the trading calendar functions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from galebook.functions import calendar
from galebook.functions.parsing import feed_time, iso_time


@pytest.fixture
def values_at(make):
    def evaluate(column_fn, timestamps):
        df = make("time timestamp_ntz", [(ts,) for ts in timestamps])
        return [value for (value,) in df.select(column_fn("time")).collect()]

    return evaluate


def test_trading_blocks_span_four_hours_starting_at_23_00(values_at):
    timestamps = [datetime(2021, 1, 1, hour, 59) for hour in range(24)]
    expected_blocks = [
        1,
        1,
        1,
        2,
        2,
        2,
        2,
        3,
        3,
        3,
        3,
        4,
        4,
        4,
        4,
        5,
        5,
        5,
        5,
        6,
        6,
        6,
        6,
        1,
    ]
    assert values_at(calendar.trading_block, [*timestamps, None]) == [
        *expected_blocks,
        None,
    ]
    assert values_at(calendar.trading_day, timestamps[-2:]) == [
        date(2021, 1, 1),
        date(2021, 1, 2),
    ]


def test_iso_weeks_span_year_boundaries(values_at):
    days = [
        datetime(2020, 12, 31),
        datetime(2021, 1, 3, 23),
        datetime(2021, 1, 4),
        datetime(2024, 12, 30),
    ]
    assert values_at(calendar.iso_year, days) == [2020, 2020, 2021, 2025]
    assert values_at(calendar.week_start, days[1:3]) == [
        date(2020, 12, 28),
        date(2021, 1, 4),
    ]


def test_half_hour_boundaries_have_microsecond_precision(values_at):
    boundary = datetime(1969, 12, 31, 23, 30)
    timestamps = [
        boundary - calendar.MICROSECOND,
        boundary,
        boundary + calendar.MICROSECOND,
    ]
    assert values_at(calendar.half_hour_start, timestamps) == [
        boundary - calendar.HALF_HOUR,
        boundary,
        boundary,
    ]
    assert values_at(calendar.on_half_hour, timestamps) == [False, True, False]
    assert values_at(calendar.clock_micros, timestamps) == [
        (ts - datetime.min) // calendar.MICROSECOND for ts in timestamps
    ]


def test_results_are_independent_of_session_time_zone(spark):
    london_session = spark.newSession()
    london_session.conf.set("spark.sql.session.timeZone", "Europe/London")
    # This local time does not exist in London: it falls in the daylight saving gap.
    raw_df = london_session.sql(
        "SELECT '28/03/2021 01:40' AS feed, '2021-03-28T02:40:00+01:00' AS iso"
    )
    parsed_df = raw_df.select(
        F.explode(F.array(feed_time("feed"), iso_time("iso"))).alias("time")
    )
    keys_df = parsed_df.select(
        calendar.half_hour_start("time"),
        calendar.trading_block("time"),
        calendar.day_key("time"),
    )
    assert keys_df.collect() == [(datetime(2021, 3, 28, 1, 30), 1, "2021-03-28")] * 2
