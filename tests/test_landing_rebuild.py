"""Test that tables maintained incrementally from landing files match a full rebuild in plain Python."""

from __future__ import annotations

import csv
import io
import json
import re
from collections import defaultdict

import pytest
from galebook.plans.evolving_orders import evolve_order_table
from galebook.plans.landing_upkeep import refresh_tables_from_landing
from galebook.schemas import ORDER_FIELDS
from galebook.sources.datasets import read_dataset
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def files(spark, sample_dir):
    return (
        read_dataset(spark, sample_dir, "landing_files")
        .filter("body IS NOT NULL")
        .sort("file_id")
        .collect()
    )


def parse_file_records(file) -> list[dict]:
    try:
        records = (
            json.loads(file.body)["result"]["records"]
            if file.file_format == "json"
            else []
        )
    except (ValueError, KeyError, TypeError):
        return []
    return [record or {} for record in records or []]


def order_fields(record: dict) -> tuple:
    raw_volume = str(record.get("ExecutedVolume"))
    volume = (
        float(raw_volume)
        if re.fullmatch(r" *[+-]?[0-9.]+([eE][+-]?[0-9]+)? *", raw_volume)
        else None
    )
    return tuple(
        volume if name == "ExecutedVolume" else record.get(name)
        for name in ORDER_FIELDS
    )


def test_evolving_order_table_contains_all_distinct_records(spark, sample_dir, files):
    locations_by_record = defaultdict(list)
    for file in files:
        for record_no, record in enumerate(parse_file_records(file), 1):
            extra_fields = {
                name: value
                for name, value in record.items()
                if name not in ORDER_FIELDS and value is not None
            }
            extra_json = json.dumps(
                extra_fields, sort_keys=True, separators=(",", ":"), ensure_ascii=False
            )
            locations_by_record[
                *order_fields(record), len(extra_fields), extra_json
            ].append((file.file_id, record_no))
    expected = [
        (*locations[0], len(locations), *record)
        for record, locations in locations_by_record.items()
    ]
    assert any(record[-2] for record in locations_by_record)
    assert_same_rows(evolve_order_table(spark, sample_dir, batches=3), expected)
