"""Test parsing of typed values from dirty strings. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from galebook.functions import parsing
from galebook.functions.values import digest
from galebook.schemas import DOUBLE, NUMERIC, TEXT


@pytest.fixture
def check(make):
    def assert_parses(parser, valid_cases: dict, invalid_inputs: list) -> None:
        expected = valid_cases | dict.fromkeys([None, "", " ", *invalid_inputs])
        df = make("text string", [(text,) for text in expected]).repartition(1)
        assert dict(df.select("text", parser("text")).collect()) == expected

    return assert_parses


def test_digits_only_strips_signs_separators_and_units(check):
    numbers = {
        "120": 120,
        "1,250 MW": 1250,
        "12.5": 125,
        "-7": 7,
        "1e3": 13,
        "007": 7,
        "16777217": 16777217,
    }
    check(parsing.digits_only, numbers, ["n/a", "NULL", "-", "１２０", "9" * 400])


def test_digits_only_can_round_to_float32(check):
    check(lambda text: parsing.digits_only(text, "float"), {"16777217": 16777216}, [])


def test_decimal_number_is_stricter_than_a_cast(check):
    numbers = {"5": 5, " +5.25 ": 5.25, "-1e2": -100, "2E-1": 0.2}
    check(
        parsing.decimal_number,
        numbers,
        ["NaN", "Infinity", "1e999", "1,250", "12 MW", "1d", "0x1p3", "5\n", "５"],
    )


def test_whole_number_truncates_toward_zero_within_int32_range(check):
    numbers = {
        "12.7": 12,
        "-12.7": -12,
        "1e2": 100,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
    }
    numbers |= {
        "0.99999999999999999999": 0,
        "-.99999999999999999999": 0,
        "1.50000000000000000000e1": 15,
    }
    check(parsing.whole_number, numbers, ["abc", "2147483648", "-2147483649"])


def test_fixed_point_rounds_half_away_from_zero(check):
    numbers = {
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "1e-999999": "0",
        "1e13": "10000000000000",
    }
    valid_cases = {text: Decimal(number) for text, number in numbers.items()}
    check(
        lambda text: parsing.parse_fixed_point(text, NUMERIC),
        valid_cases,
        ["1e14", "1e999999", "NaN"],
    )


def test_flag_ignores_case_and_surrounding_spaces(check):
    check(
        parsing.flag,
        {"Y": True, " true ": True, "1": True, "No": False, "f": False},
        ["maybe", "2", "yes\n"],
    )


def test_feed_time_requires_exact_format(check):
    timestamps = {
        "31/12/2023 23:30": datetime(2023, 12, 31, 23, 30),
        "29/02/2020 00:07": datetime(2020, 2, 29, 0, 7),
    }
    invalid = [
        "1/3/2023 0:00",
        "29/02/2021 00:00",
        "01/01/2021 24:00",
        "01/01/2021 00:00:00",
        "01/01/2021 00:00\n",
    ]
    check(parsing.feed_time, timestamps, invalid)


def test_iso_time_converts_to_utc(check):
    timestamps = {
        "2021-03-28": datetime(2021, 3, 28),
        " 2021-03-28 01:30 ": datetime(2021, 3, 28, 1, 30),
        "2021-03-28T01:30:00.25Z": datetime(2021, 3, 28, 1, 30, 0, 250000),
        "2021-03-28T01:30:00+05:30": datetime(2021, 3, 27, 20),
        "2021-03-28T23:30:00.1234567-01:00": datetime(2021, 3, 29, 0, 30, 0, 123456),
    }
    invalid = [
        "2021",
        "2021-3-28",
        "2021-02-30",
        "2021-03-28T24:00",
        "2021-03-28T01:30:00+99:00",
        "today",
    ]
    check(parsing.iso_time, timestamps, invalid)


def test_digests_match_iff_rows_are_equal(make):
    nan = float("nan")
    duplicate_rows = [
        ("a", None, 0.0),
        ("a", None, -0.0),
        (None, None, nan),
        (None, None, nan),
    ]
    unique_rows = [
        (None, "a", 0.0),
        ("a", "", 0.0),
        ("", "a", 0.0),
        ("A", None, 0.0),
        (None, None, None),
    ]
    df = make("a string, b string, x double", duplicate_rows + unique_rows)
    assert df.select(
        digest({"a": TEXT, "b": TEXT, "x": DOUBLE})
    ).distinct().count() == 2 + len(unique_rows)
