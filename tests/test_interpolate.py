"""Tests for interpolation by row position and the underlying chunked scan."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
import pytest
from hypothesis import given

from galebook.operators.interpolate import interpolate_by_position
from galebook.operators.series import ChunkedSeries
from tests.compare import assert_same_rows
from tests.series import SERIES_SCHEMA, STEPS, at, make_series, random_series, seeds


def interpolated(df):
    return interpolate_by_position(
        df, ["value"], "time", keys=["key"], tie_break=["id"]
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([None, 1.0, None, None, 4.0, None], [None, 1.0, 2.0, 3.0, 4.0, 4.0]),
        ([1.0, float("nan"), float("inf"), 4.0], [1.0, 2.0, 3.0, 4.0]),
        ([None, None], [None, None]),
        ([0.0, *[None] * 39, 40.0], [float(number) for number in range(41)]),
    ],
)
def test_interpolates_missing_values(make, values, expected):
    assert_same_rows(
        interpolated(make(SERIES_SCHEMA, make_series(values))), make_series(expected)
    )


def test_interpolates_by_row_position_not_elapsed_time(make):
    df = make(SERIES_SCHEMA, make_series([0.0, None, 10.0], hours=[0, 1, 5000]))
    assert_same_rows(
        interpolated(df), make_series([0.0, 5.0, 10.0], hours=[0, 1, 5000])
    )


def test_interpolation_ignores_rows_with_null_timestamps(make):
    rows = [
        (0, 1, None, 9.0),
        (1, 1, None, None),
        (2, 1, at(0), None),
        (3, 1, at(1), 1.0),
    ]
    assert_same_rows(interpolated(make(SERIES_SCHEMA, rows)), rows)


@given(seeds)
def test_interpolation_matches_pandas(make, seed):
    rows = random_series(seed)
    pandas_df = pd.DataFrame(rows, columns=["id", "key", "time", "value"])
    filled = pandas_df.groupby("key", dropna=False)["value"].transform(
        pd.Series.interpolate
    )
    expected = [
        (*row[:3], None if pd.isna(value) else value)
        for row, value in zip(rows, filled, strict=True)
    ]
    assert_same_rows(interpolated(make(SERIES_SCHEMA, rows[::-1])), expected)


@pytest.mark.parametrize("span", [None, timedelta(hours=1), timedelta(days=400)])
def test_scan_is_independent_of_chunking(make, span):
    rows = random_series(7, [step for step in STEPS if step])
    expected = []
    for row in rows:
        series = [other for other in rows if other[1] == row[1]]
        position = series.index(row) + 1
        non_null = [
            (other[3], pos)
            for pos, other in enumerate(series, 1)
            if other[3] is not None
        ]
        preceding = [(None, None), *(pair for pair in non_null if pair[1] < position)]
        following = [*(pair for pair in non_null if pair[1] > position), (None, None)]
        running_sum, total = (
            sum((value for value, pos in non_null if pos <= end), 0.0)
            for end in (position, len(rows))
        )
        expected.append(
            (*row, position, *preceding[-1], *following[0], running_sum, total)
        )

    df = make(SERIES_SCHEMA, rows)
    if span:
        chunks = ChunkedSeries.by_calendar(df, ["key"], "time", span)
    else:
        chunks = ChunkedSeries.by_rank(df, ["key"], ["time"])
    assert_same_rows(chunks.scan(neighbours=["value"], sums=["value"]), expected)


def test_detects_changes_across_chunks(make):
    values = [1.0] * 3 + [2.0] * 30 + [1.0] * 6 + [3.0]
    chunks = ChunkedSeries.by_rank(
        make(SERIES_SCHEMA, make_series(values)), ["key"], ["time"]
    )
    changes_df = (
        chunks.changes_in("value")
        .scan(neighbours=["id"])
        .select("id", "position", "next_id")
    )
    assert_same_rows(changes_df, [(0, 1, 3), (3, 2, 33), (33, 3, 39), (39, 4, None)])


def test_rows_with_same_key_and_timestamp_are_distributed_across_chunks(spark):
    skewed_df = spark.range(40_000).selectExpr(
        "id", "1 AS key", "TIMESTAMP_NTZ '2021-01-01' AS time"
    )
    chunk_sizes = (
        ChunkedSeries.by_rank(skewed_df, ["key"], ["time", "id"])
        .rows.groupBy("_chunk")
        .count()
        .collect()
    )
    assert max(size for _, size in chunk_sizes) < 0.4 * 40_000
