"""Test that merges scan only the required rows and columns."""

from __future__ import annotations

import pytest

from galebook.operators.key_set import KeySet
from galebook.plans.order_upkeep import CurrentOrders, upsert_linear_orders
from galebook.schemas import DATASETS
from galebook.sinks import merging
from galebook.sinks.table import Table, by_id_range
from galebook.sources.datasets import read_dataset
from tests.awkward import SLOTS, write_datasets
from tests.compare import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(("broadcast_bytes", "wide_scans"), [(1 << 20, 1), (0, 2)])
def test_deduplicates_archive_in_one_scan_when_duplicate_ids_can_be_broadcast(
    spark, tmp_path, monkeypatch, broadcast_bytes, wide_scans
):
    archived = [
        {"record_id": record_id}
        for record_id in (1, 1, None, None, *[2] * 50, 3, 4, None)
    ]
    records = [
        {"record_id": 1},
        {"record_id": 2, "TradeID": ""},
        {"record_id": 5},
        {"TradeID": "no id"},
        None,
    ]
    results = [{"records": records}, {"records": []}, {"records": None}, None]
    pages = [
        {"page_id": n, "fetched_at": SLOTS[0], "result": result}
        for n, result in enumerate(results)
    ]
    data_dir = write_datasets(
        tmp_path, {"order_records": archived, "order_pages": pages * 2}, files=2
    )
    original_replace, plans = Table.replace, []
    monkeypatch.setattr(KeySet, "broadcast_bytes", broadcast_bytes)
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_replace(table, df),
    )

    outcomes_df = upsert_linear_orders(spark, data_dir).select("record_id", "outcome")

    assert_same_rows(
        outcomes_df,
        [(2, "updated"), (5, "inserted"), *((n, "unchanged") for n in (None, 1, 3, 4))],
    )
    assert [plan.count("FileScan") for plan in plans] == [wide_scans]


def test_first_pass_over_pages_reads_only_record_ids(
    spark, awkward_dir, out_dir, make, monkeypatch
):
    original_checkpoint = merging.checkpoint
    plans = []
    monkeypatch.setattr(
        merging,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df, "formatted"))
        or original_checkpoint(df),
    )
    orders = CurrentOrders(spark, out_dir)
    orders.start_from(make(DATASETS["order_records"], []))
    orders.merge(read_dataset(spark, awkward_dir, "order_pages"))
    assert "records:array<struct<record_id:bigint>>" in plans[0]


def test_upsert_skips_key_lookup_for_new_partitions(spark, out_dir, make, monkeypatch):
    schema, captured_keys = "key int, text string", []
    table = Table(spark, out_dir, ["key"], by_id_range("key", width=10))
    table.replace(make(schema, [(1, "old"), (2, "old"), (None, "old")]))
    monkeypatch.setattr(
        "galebook.sinks.table.KeySet",
        lambda keys_df: captured_keys.append(keys_df) or KeySet(keys_df),
    )
    upsert_rows = [(key, "new") for key in (1, 3, None, 10, 20)]
    merging.upsert(table, make(schema, upsert_rows))
    assert_same_rows(table.read(), [(2, "old"), *upsert_rows])
    assert_same_rows(captured_keys[0], [(1,), (3,), (None,)])
