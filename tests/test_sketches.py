"""Test that sketch-based estimates are within tolerance of the exact results."""

from __future__ import annotations

import random

import numpy as np
import pytest

from galebook.functions.calendar import SIX_HOURS
from galebook.plans import sketches
from galebook.sinks.targets import FolderTarget
from galebook.sources.views_sql import ORDERS_CTE, SERIES_CTE
from tests.awkward import write_datasets
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.series import at


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, probability):
    assert np.mean(values < estimate) <= probability + 0.01
    assert np.mean(values <= estimate) >= probability - 0.01


def assert_rolling_medians(spark, data_dir):
    sql = f"WITH {ORDERS_CTE} SELECT delivery_start AS t, volume FROM archived WHERE volume > 0 AND t IS NOT NULL"
    orders = run_sql(sql, data_dir).to_pandas()
    estimates = to_sorted_rows(sketches.approx_rolling_median(spark, data_dir))
    assert [start for start, _, _ in estimates] == sorted(set(orders.t))
    for start, count, median in estimates:
        window_volumes = orders.volume[
            orders.t.between(start - SIX_HOURS, start, inclusive="right")
        ]
        assert count == len(window_volumes)
        assert_near_quantile(median, window_volumes, 0.5)


def test_rolling_median(spark, data_dir):
    assert_rolling_medians(spark, data_dir)


def test_rolling_median_with_windows_exceeding_sketch_size(spark, tmp_path):
    rng = random.Random(0)
    hours = rng.choices([0, 1, 1, 1, 5.5, 6, 7, 13], k=80_000)
    orders = [
        {
            "record_id": record_id,
            "DeliveryStart": str(at(hour)),
            "ExecutedVolume": str(hour + rng.expovariate(0.2)),
        }
        for record_id, hour in enumerate(hours)
    ]
    assert_rolling_medians(spark, write_datasets(tmp_path, {"order_records": orders}))


def test_error_quantiles(spark, data_dir, out_dir):
    sql = "SELECT date_trunc('week', slot)::DATE AS monday, latest - outturn AS mw FROM series WHERE mw IS NOT NULL"
    errors = run_sql(f"WITH {SERIES_CTE} {sql}", data_dir).to_pandas()
    estimates = to_sorted_rows(
        sketches.approx_error_quantiles(spark, data_dir, out_dir)
    )
    assert [row[0] for row in estimates] == [*sorted(set(errors.monday)), None]
    for week_start, count, *quantiles in estimates:
        period_errors = (
            errors.mw if week_start is None else errors.mw[errors.monday == week_start]
        )
        assert count == len(period_errors)
        for estimate, probability in zip(quantiles, (0.05, 0.5, 0.95), strict=True):
            assert_near_quantile(estimate, period_errors, probability)

    second_week_start = estimates[1][0]
    first_week = (
        FolderTarget(spark, out_dir)
        .read("daily_error_sketches")
        .where(f"day < '{second_week_start}'")
    )
    assert [
        row[1] for row in to_sorted_rows(sketches.estimate_error_quantiles(first_week))
    ] == [estimates[0][1]] * 2


def test_distinct_orders_and_trades(spark, data_dir):
    periods = {
        "day": "delivery_start",
        "week": "date_trunc('week', delivery_start)",
        "all": "NULL",
    }
    sql = " UNION ALL ".join(
        f"""SELECT '{grain}', {start}::DATE, count(DISTINCT nullif(OrderID, '')), count(DISTINCT nullif(TradeID, ''))
            FROM archived WHERE delivery_start IS NOT NULL GROUP BY ALL"""
        for grain, start in periods.items()
    )
    estimates = to_sorted_rows(sketches.approx_distinct_orders(spark, data_dir))
    for estimate, exact in zip(
        estimates,
        to_sorted_rows(run_sql(f"WITH {ORDERS_CTE} {sql}", data_dir)),
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_frequent_portfolios(spark, data_dir):
    sql = """
        SELECT Portfolio, count(*) AS sent, sum(count(*)) OVER ()::BIGINT AS total
        FROM order_records WHERE Portfolio IS NOT NULL GROUP BY Portfolio QUALIFY 100 * sent >= total"""
    assert_same_rows(
        sketches.frequent_portfolios(spark, data_dir), run_sql(sql, data_dir)
    )
