"""Test that supply curves are consistent across small and large auctions, and that only large ones are chunked."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from galebook.operators.series import ChunkedSeries
from galebook.plans.order_book import merit_order_curve
from tests.awkward import write_datasets
from tests.compare import assert_same_rows, to_sorted_rows

START_TIME = datetime(2021, 1, 1)
SMALL_AUCTIONS, CROWD = 1000, 300


@pytest.fixture(scope="module")
def book_dir(tmp_path_factory) -> str:
    """Write many single-order auctions, plus the same edge-case bids in a small and a large (null product) auction."""
    edge_case_bids = [
        {"P1": -0.0, "V1": 1.0, "P2": 0.0, "V2": 2.0, "P3": -5.0, "V3": 4.0},
        {
            "P1": None,
            "V1": 8.0,
            "P2": math.nan,
            "V2": 8.0,
            "P3": 1.0,
            "V3": math.inf,
            "P4": 1.0,
            "V4": 0.0,
        },
        {"P1": 1.0, "V1": 8.0, "DeliveryStart": None},
    ]
    bids = [
        bid | {"BiddingLevelName": product}
        for product in ("", None)
        for bid in edge_case_bids
    ]
    bids += [{"P1": float(1 + n // 2), "V1": 0.5} for n in range(2 * CROWD)]
    bids += [
        {"BiddingLevelName": str(n), "P1": -0.0, "V1": 3.0}
        for n in range(SMALL_AUCTIONS)
    ]
    records = [
        {"record_id": n, "DeliveryStart": START_TIME.isoformat()} | bid
        for n, bid in enumerate(bids)
    ]
    return write_datasets(
        tmp_path_factory.mktemp("book"), {"order_records": records + records[:10]}
    )


def test_small_and_large_auctions_handle_edge_cases_and_duplicates_consistently(
    spark, book_dir
):
    expected = [
        (product, START_TIME, *step)
        for product in ("", None)
        for step in ((-5.0, 1, 4.0, 4.0), (0.0, 2, 3.0, 7.0))
    ]
    expected += [
        (None, START_TIME, float(price), 2, 1.0, 7.0 + price)
        for price in range(1, CROWD + 1)
    ]
    expected += [(str(n), START_TIME, 0.0, 1, 3.0, 3.0) for n in range(SMALL_AUCTIONS)]
    curves = to_sorted_rows(merit_order_curve(spark, book_dir))
    assert_same_rows(curves, expected)
    assert "-0.0" not in {str(price) for _, _, price, *_ in curves}


def test_only_large_auctions_are_repartitioned_into_chunks(
    spark, book_dir, monkeypatch
):
    by_rank, chunked_dfs = ChunkedSeries.by_rank, []
    monkeypatch.setattr(
        ChunkedSeries,
        "by_rank",
        lambda df, *args: chunked_dfs.append(df) or by_rank(df, *args),
    )
    merit_order_curve(spark, book_dir)
    assert_same_rows(chunked_dfs[0].groupBy("product").count(), [(None, 2 + CROWD)])
