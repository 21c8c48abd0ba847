"""Test that incrementally maintained tables match a full rebuild after reordered, replayed or interrupted batches."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from galebook.operators.batches import split_by_arrival_time
from galebook.plans import forecast_upkeep_sql, order_upkeep_sql
from galebook.plans.forecast_upkeep import NationalSeries, OutturnMedians, SiteSeries
from galebook.plans.order_upkeep import (
    CurrentOrders,
    DailyVolume,
    OrderArchive,
    OrderHistory,
)
from galebook.schemas import DATASETS
from galebook.sinks.table import IDS_PER_RANGE
from galebook.sources.datasets import read_dataset
from galebook.sources.views_sql import typed_feed
from tests.awkward import SLOTS
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.stops import stopped_at_commit


@pytest.fixture
def dataset(spark, awkward_dir):
    return lambda name: read_dataset(spark, awkward_dir, name)


@pytest.fixture
def deliver(spark, awkward_dir):
    """Merge a dataset's files of out-of-order rows, retrying one after an interruption and replaying another."""

    def merge_batches(name, merge, last_commit):
        first, second, third = (
            spark.read.parquet(f"{awkward_dir}/{name}.parquet/part-{n}.parquet")
            for n in range(3)
        )
        merge(first)
        with stopped_at_commit(last_commit):
            merge(second)
        merge(second)
        merge(third.union(first))

    return merge_batches


def test_current_orders(spark, out_dir, awkward_dir, dataset, deliver):
    orders = CurrentOrders(spark, out_dir)
    orders.start_from(dataset("order_records"))
    deliver("order_pages", orders.merge, last_commit=1)
    orders.start_from(dataset("order_records"))
    assert_matches_sql(orders.read(), order_upkeep_sql.CURRENT_ORDERS_SQL, awkward_dir)


def test_order_history(spark, out_dir, awkward_dir, dataset, deliver):
    history = OrderHistory(spark, out_dir)
    history.extend(dataset("order_pages").limit(0), dataset("order_records"))
    deliver("order_pages", history.extend, last_commit=2)
    assert_matches_sql(history.read(), order_upkeep_sql.ORDER_VERSIONS_SQL, awkward_dir)


@pytest.mark.parametrize("stopped", [False, True])
def test_initial_history_load_handles_duplicates_nulls_and_hot_key(
    spark, out_dir, make, stopped
):
    def make_page(page_id, fetched_at, *records):
        return {
            "page_id": page_id,
            "fetched_at": fetched_at,
            "result": {"records": records},
        }

    archived = [
        {"record_id": record_id} for record_id in (None, None, 1, 2, *[3] * 200)
    ]
    pages = [
        make_page(n, SLOTS[0], {"record_id": 9, "TradeID": "AB"[n // 50 % 2]})
        for n in range(150)
    ]
    pages += [
        make_page(
            200,
            SLOTS[1],
            {"record_id": 1},
            {"record_id": 2, "TradeID": ""},
            {"record_id": 4},
            {},
        )
    ] * 2
    pages += [make_page(201, None, {"record_id": 5}), make_page(202, SLOTS[1])]
    history = OrderHistory(spark, out_dir)
    input_dfs = make(DATASETS["order_pages"], pages), make(
        DATASETS["order_records"], archived
    )
    if stopped:
        with stopped_at_commit(2):
            history.extend(*input_dfs)
    history.extend(*input_dfs)

    assert_same_rows(
        history.read().drop("ExecutedVolume"),
        [
            *((record_id, 1, None, None, True, None) for record_id in (None, 1, 3, 5)),
            (2, 1, None, SLOTS[1], False, None),
            (2, 2, SLOTS[1], None, True, ""),
            (4, 1, SLOTS[1], None, True, None),
            (9, 1, SLOTS[0], SLOTS[0], False, "A"),
            (9, 2, SLOTS[0], SLOTS[0], False, "B"),
            (9, 3, SLOTS[0], None, True, "A"),
        ],
    )
    assert history.sightings.read().count() == 4 + 150 + 3 + 1
    assert "alone" not in history.sightings.schema().names


def test_daily_volume(spark, out_dir, awkward_dir, dataset, deliver):
    daily = DailyVolume(spark, out_dir)
    daily.start_from(dataset("order_records"))
    deliver("order_pages", daily.refresh, last_commit=2)
    assert_matches_sql(
        daily.changes(), order_upkeep_sql.DAILY_VOLUME_CHANGES_SQL, awkward_dir
    )


def test_daily_volume_rewrites_only_old_and_new_partitions_of_moved_order(
    spark, out_dir, make
):
    archived = [
        {"record_id": day, "DeliveryStart": f"2021-01-0{day}", "ExecutedVolume": "1"}
        for day in (1, 2, 3)
    ]
    moved_order = archived[0] | {"DeliveryStart": "2021-01-02"}
    daily = DailyVolume(spark, out_dir)
    daily.start_from(make(DATASETS["order_records"], archived))
    folders_before = set(daily.totals.folders())
    page = {"page_id": 1, "fetched_at": SLOTS[0], "result": {"records": [moved_order]}}
    daily.refresh(make(DATASETS["order_pages"], [page]))
    assert_same_rows(
        daily.totals.read().drop("shares"),
        [(date(2021, 1, 2), 2, 2.0), (date(2021, 1, 3), 1, 1.0)],
    )
    assert set(daily.totals.folders()) & folders_before == set(
        daily.totals.folders({"2021-01-03"})
    )


def test_page_merge_does_not_read_or_rewrite_unaffected_partitions(
    spark, out_dir, make
):
    base_order = {"DeliveryStart": "2021-01-01", "ExecutedVolume": "1"}
    archived = [{"record_id": i * IDS_PER_RANGE, **base_order} for i in range(9)]
    records = make(DATASETS["order_records"], archived)
    empty_pages = make(DATASETS["order_pages"], [])
    orders = CurrentOrders(spark, out_dir)
    history = OrderHistory(spark, out_dir)
    daily = DailyVolume(spark, out_dir)
    orders.start_from(records)
    history.extend(empty_pages, records)
    daily.start_from(records)

    tables = (orders.table, history.sightings, history.versions, daily.ledger)
    unaffected_partitions = set("01235678")
    folders_before = [
        folder for table in tables for folder in table.folders(unaffected_partitions)
    ]
    for file in (
        file for folder in folders_before for file in Path(folder).glob("*.parquet")
    ):
        file.write_text("Corrupted for the test, so that reading it fails.")
    page = {
        "page_id": 1,
        "fetched_at": SLOTS[0],
        "result": {"records": [archived[4] | {"ExecutedVolume": "5"}]},
    }
    for merge in (orders.merge, history.extend, daily.refresh):
        merge(make(DATASETS["order_pages"], [page]))

    assert sorted(
        folder for table in tables for folder in table.folders(unaffected_partitions)
    ) == sorted(folders_before)
    assert_same_rows(
        orders.table.read({"4"}).select("ExecutedVolume", "outcome"), [("5", "updated")]
    )
    assert_same_rows(
        history.versions.read({"4"}).select("version_no", "ExecutedVolume"),
        [(1, "1"), (2, "5")],
    )
    assert_same_rows(daily.changes(), [(date(2021, 1, 1), 9, 9, 9.0, 13.0)])


def test_site_series(spark, out_dir, awkward_dir, deliver):
    series = SiteSeries(spark, out_dir)
    deliver("site_forecast_raw", series.merge, last_commit=3)
    assert_matches_sql(series.read(), forecast_upkeep_sql.SITE_SERIES_SQL, awkward_dir)
    invalid_rows = run_sql(
        f"SELECT row_id FROM {typed_feed('site_forecast_raw')} WHERE slot IS NULL",
        awkward_dir,
    )
    assert_same_rows(series.rejected.read().select("row_id"), invalid_rows)


def test_national_series(spark, out_dir, awkward_dir, dataset, deliver):
    national = NationalSeries(spark, out_dir)
    national.start_from(dataset("forecast_raw"))
    deliver("forecast_updates", national.merge, last_commit=2)
    assert_matches_sql(
        national.read(), forecast_upkeep_sql.NATIONAL_SERIES_SQL, awkward_dir
    )


def test_outturn_medians(spark, out_dir, awkward_dir, dataset, deliver):
    medians = OutturnMedians(spark, out_dir)
    medians.start_from(dataset("forecast_raw"))
    deliver("forecast_updates", medians.correct, last_commit=1)
    assert_matches_sql(
        medians.restatements(), forecast_upkeep_sql.RESTATED_MEDIANS_SQL, awkward_dir
    )


def test_backfill_preserves_partitions_outside_date_range(spark, out_dir, make):
    def make_records(*rows):
        return make(
            DATASETS["order_records"],
            [{"record_id": n, "DeliveryStart": start} for n, start in rows],
        )

    archive = OrderArchive(spark, out_dir)
    archive.write(
        make_records((1, "2021-01-01"), (2, "2021-01-02"), (3, "2021-01-03"), (4, None))
    )
    for _ in range(2):
        archive.backfill(
            make_records((5, "2021-01-02"), (6, "2021-01-01")),
            date(2021, 1, 2),
            date(2021, 1, 3),
        )
    stored = archive.read().select("record_id", "delivery_date")
    assert_same_rows(stored, [(1, date(2021, 1, 1)), (5, date(2021, 1, 2)), (4, None)])


def test_split_by_arrival_time_preserves_row_count(dataset):
    updates = dataset("forecast_updates")
    batches = split_by_arrival_time(updates, "received_at", 5)
    assert (len(batches), sum(batch.count() for batch in batches)) == (
        5,
        updates.count(),
    )
