"""Test jobs on small inputs against hand-calculated results. All rows and files are synthetic."""

from __future__ import annotations

import json

import pytest

from galebook.plans.accuracy import forecast_revisions
from galebook.plans.evolving_orders import EvolvingOrders
from galebook.plans.landing_upkeep import LandedTables, refresh_tables_from_landing
from galebook.plans.order_book import marginal_prices, peak_commitments
from galebook.plans.quality import feed_punctuality
from galebook.plans.statements import monthly_member_statements
from galebook.schemas import DATASETS, INITIAL, LATEST, OUTTURN, SLOT
from galebook.sinks.targets import FolderTarget
from tests.awkward import write_datasets
from tests.compare import assert_same_rows
from tests.series import at
from tests.stops import stopped_at_commit


def format_feed_time(hour: float) -> str:
    return f"{at(hour):%d/%m/%Y %H:%M}"


def order(
    record_id: int, start: float, end: float, volume: object, **fields: object
) -> dict:
    delivery_window = {
        "DeliveryStart": at(start).isoformat(),
        "DeliveryEnd": at(end).isoformat(),
    }
    return {
        "record_id": record_id,
        "ExecutedVolume": str(volume),
        **delivery_window,
        **fields,
    }


def make_document(*records: object) -> dict:
    return {"result": {"records": list(records)}}


@pytest.fixture
def data(tmp_path):
    return lambda **datasets: write_datasets(tmp_path / "data", datasets)


@pytest.fixture
def landed(make):
    """Return a factory that builds landing files from ``(file_id, format, body)`` tuples, received in ID order."""
    return lambda *files: make(
        DATASETS["landing_files"],
        [(n, f"{n}", fmt, at(n), body) for n, fmt, body in files],
    )


def test_clearing_price_is_between_last_filled_and_first_unfilled_bid(spark, data):
    orders = [
        order(1, 0, 1, 12, P1=5.0, V1=10.0, P2=8.0, V2=10.0, P3=20.0, V3=5.0),
        order(2, 0, 1, 0, P1=9.0, V1=7.0),
    ]
    prices_df = marginal_prices(spark, data(order_records=[*orders, orders[0]]))
    metrics_df = prices_df.select(
        "offered_mw", "filled_mw", "bid_value", "marginal_price", "next_price"
    )
    assert_same_rows(metrics_df, [(32.0, 12.0, 66.0, 8.0, 9.0)])


def test_peak_commitments_sum_overlapping_orders_and_count_oversized_orders(
    spark, data
):
    orders = [
        order(1, 0, 2, 5, Portfolio="a"),
        order(2, 1, 3, "1e14", Portfolio="a"),
        order(3, 3, 4, 6, Portfolio="a"),
    ]
    orders += [
        order(*args, Portfolio="b")
        for args in ((4, 0, 1, 2), (5, 1, 2, 2), (6, 0, 2, "1e30"))
    ]
    peaks = peak_commitments(spark, data(order_records=orders)).collect()
    assert sorted(map(tuple, peaks)) == [
        ("a", at(1), 1e14 + 5, 2, 0),
        ("b", at(0), 2.0, 1, 1),
    ]


def test_revisions_skip_unchanged_values_and_count_reversals(spark, data):
    updates = [
        {
            "update_id": 9 - n,
            "received_at": at(n),
            SLOT: format_feed_time(24),
            LATEST: raw_value,
        }
        for n, raw_value in enumerate(["100", "130", "130", "n/a", "110", "105"])
    ]
    assert_same_rows(
        forecast_revisions(spark, data(forecast_updates=updates)),
        [(at(24), 3, 1, 100.0, 105.0, 55.0)],
    )


def test_feed_punctuality_uses_first_outturn_per_slot(spark, data):
    arrivals = [
        (0, 0.5, None),
        (0, 1, "4"),
        (0, 9, "5"),
        (1, 4, "7"),
        (1, 5, "7.9"),
        (2, 4, "1"),
    ]
    rows = [
        {
            "row_id": n,
            "site_id": 1,
            SLOT: format_feed_time(slot),
            "received_at": at(hour),
            OUTTURN: mw,
        }
        for n, (slot, hour, mw) in enumerate(arrivals)
    ]
    assert_same_rows(
        feed_punctuality(spark, data(site_forecast_raw=rows)),
        [(1, at(0).date(), 3, 1, 1, 7200.0, 10800)],
    )


def test_statements_fill_cheapest_bids_first_and_deduplicate_orders(
    spark, data, out_dir
):
    bid = {
        "MemberName": "Ölwerk ",
        "SettlementCurrency": "GBP",
        "P1": 30.0,
        "V1": 10.0,
        "P2": 10.0,
        "V2": 4.0,
    }
    period = {"OrderID": "a", "OrderPeriodID": "1"}
    archived = [
        order(1, 0, 2, 1, **bid, **period),
        order(2, 0, 2, 1, **bid, **period),
        order(3, 0, 25, 1, **bid),
    ]
    archived += [
        order(4, 0, 1, 15, **bid),
        order(5, 0, 1, 0, **bid),
        order(6, 0, 0.5, 2, P3=-5.0, V3=2.0),
    ]
    amended = order(2, 0, 2, 6, **bid | {"MemberName": "ÖLWERK"}, **period)
    pages = [{"page_id": 1, "fetched_at": at(0), **make_document(amended)}]
    statements_df = monthly_member_statements(
        spark, data(order_records=archived, order_pages=pages), out_dir
    )
    month = f"{at(0):%Y-%m}"
    assert_same_rows(
        statements_df,
        [
            ("ölwerk", "gbp", month, 1, 2, 12.0, 200.0),
            (None, None, month, 1, 0, 1.0, -5.0),
        ],
    )
    assert_same_rows(
        FolderTarget(spark, out_dir).read("unpriced_orders").select("record_id"),
        [(3,), (4,)],
    )


@pytest.mark.parametrize("batches", [[(0, 1, 2)], [(1, 2), (0,), (0, 1)]])
def test_order_schema_evolution_is_independent_of_batching(
    spark, landed, out_dir, batches
):
    first = '[{"record_id": 1, "n": 1e7, "o": {"a": 1.0, "b": "x"}}, {"record_id": 9000000, "gone": null}, null]'
    second = '[{"o": {"b": "x", "a": 1}, "n": 10000000, "record_id": 1},'
    second += '{"record_id": 1, "n": "1", "N": true, "p1": 2}]'
    files = [
        (n, "json", f'{{"result": {{"records": {records}}}}}')
        for n, records in enumerate([first, second, "[{"])
    ]
    orders = EvolvingOrders(spark, out_dir)
    for batch in batches:
        orders.merge(landed(*(files[index] for index in batch)))
    columns = (
        "file_id",
        "record_no",
        "occurrence_count",
        "record_id",
        "further_count",
        "further_fields",
    )
    expected = [
        (0, 1, 2, 1, 2, '{"n":10000000,"o":{"a":1,"b":"x"}}'),
        (0, 2, 1, 9000000, 0, "{}"),
        (0, 3, 1, None, 0, "{}"),
        (1, 2, 1, 1, 3, '{"N":true,"n":"1","p1":2}'),
    ]
    assert_same_rows(orders.read().select(*columns), expected)
    assert_same_rows(orders.malformed.read().select("file_id"), [(2,)])


def test_late_arriving_file_restates_interpolated_values_joins_and_totals(
    spark, landed, out_dir
):
    orders_json = json.dumps(make_document(order(1, 24, 25, 2.5), order(2, 24, 25, 4)))
    initial_csv = f'note,{INITIAL},{SLOT}\n,100,{format_feed_time(0)}\n"a,b",,{format_feed_time(24)}\n,300,{format_feed_time(48)}\n'
    late_csv = f'{SLOT},{INITIAL}\r\n{format_feed_time(48)},"1,100"\r\n'
    tables = LandedTables(spark, out_dir)
    tables.merge(
        landed(
            (1, "csv", initial_csv),
            (2, "json", orders_json),
            (3, "json", "{}"),
            (4, "xml", "<a/>"),
        )
    )
    assert_same_rows(
        tables.delivered.read().select("record_id", INITIAL), [(1, 200.0), (2, 200.0)]
    )

    with stopped_at_commit(6):
        tables.merge(landed((5, "csv", late_csv)))
    tables.merge(landed((5, "csv", late_csv), (1, "csv", initial_csv)))
    tables.merge(landed((6, "json", orders_json)))
    metrics_df = tables.by_slot().drop("week_forecast", "week_volume")
    unmatched = (0, None, None, None, None)
    assert_same_rows(
        metrics_df,
        [
            (at(0), 100.0, *unmatched),
            (at(24), 600.0, 2, 1200.0, 6.0, 1200.0, 6.5),
            (at(48), 1100.0, *unmatched),
        ],
    )
    assert_same_rows(
        tables.set_aside.read().select("file_id", "status"),
        [(3, "no_records"), (4, "bad_format")],
    )
    assert tables.linear.read().count() == 2


def test_rejects_invalid_header_flag(spark, empty_dir, out_dir):
    with pytest.raises(ValueError, match="true or false"):
        refresh_tables_from_landing(spark, empty_dir, out_dir, header="yes")
