"""Test atomic partition overwrites, appends and upserts on Parquet tables."""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import duckdb
import pytest

from galebook.filesystem import FileSystem
from galebook.operators.key_set import KeySet
from galebook.sinks.merging import (
    append,
    read_matching_rows,
    read_affected_partitions,
    upsert,
)
from galebook.sinks.table import Table, by_day, by_id_range, by_month
from tests.compare import assert_same_rows, get_physical_plan
from tests.stops import stopped_at_commit

SCHEMA = "key int, text string"
TWO_KEY_PARTITIONING = by_id_range("key", width=2)


@pytest.fixture
def table(spark, out_dir, make):
    table = Table(spark, out_dir, ["key"], TWO_KEY_PARTITIONING)
    table.replace(make(SCHEMA, [(1, "a"), (2, "b"), (None, "c")]))
    return table


def test_reading_missing_table_raises(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        Table(spark, out_dir).read()


def test_create_is_noop_for_existing_table(table):
    table.create(table.read().schema)
    assert table.read().count() == 3


def test_read_uses_single_scan_after_mixed_writes(spark, table, make):
    upsert(table, make(SCHEMA, [(1, "x"), (None, "y")]), remove=make("key int", [(2,)]))
    upsert(table, make(SCHEMA, [(1, None), (5, "z")]))
    append(table, make(SCHEMA, [(2, "back")]))
    table.replace_partitions(make(SCHEMA, [(6, "new")]), {"2", "3"})
    df = Table(spark, table.path).read()
    assert_same_rows(df, [(None, "y"), (1, None), (2, "back"), (6, "new")])
    assert [
        get_physical_plan(df).count(node)
        for node in ("FileScan", "Join", "Exchange", "Union")
    ] == [1, 0, 0, 0]


def test_external_reader_needs_only_latest_commit_marker(table, make):
    upsert(table, make(SCHEMA, [(2, "new")]))
    latest = max(
        Path(table.path, "_markers").glob("*.json"), key=lambda marker: int(marker.stem)
    )
    files = [
        f"{table.path}/_data/{folder}/*.parquet"
        for folder in json.loads(latest.read_text())["folders"].values()
    ]
    rows = duckdb.connect().read_parquet(files).select("key, text").to_arrow_table()
    assert_same_rows(rows, [(1, "a"), (2, "new"), (None, "c")])


def test_opening_table_reads_one_marker_after_1000_commits(
    spark, table, make, monkeypatch
):
    first_marker = Path(table.path, "_markers", "1.json")
    for version in range(2, 1000):
        first_marker.with_stem(str(version)).write_text(first_marker.read_text())
    append(table, make(SCHEMA, [(9, "last")]))
    read_text, opened_paths = FileSystem.read_text, []
    monkeypatch.setattr(
        FileSystem,
        "read_text",
        lambda fs, path: opened_paths.append(path) or read_text(fs, path),
    )
    assert Table(spark, table.path).read().count() == 4
    assert opened_paths == [str(first_marker.with_stem("1000"))]


def test_replace_accepts_query_on_same_table(table):
    table.replace(table.read().filter("key = 1"))
    assert_same_rows(table.read(), [(1, "a")])


@pytest.mark.parametrize("merge", [append, upsert])
def test_in_place_rows_are_written_to_new_and_existing_tables(
    spark, out_dir, make, merge
):
    table = Table(spark, out_dir, ["key"], TWO_KEY_PARTITIONING)
    merge(table, make(SCHEMA, [(1, "a")]), in_place=make(SCHEMA, [(None, "b")]))
    merge(table, make(SCHEMA, [(2, "c")]), in_place=make(SCHEMA, [(0, "d")]))
    assert_same_rows(table.read(), [(1, "a"), (None, "b"), (2, "c"), (0, "d")])


def test_interrupted_write_preserves_existing_rows(table, make):
    with stopped_at_commit(1):
        upsert(table, make(SCHEMA, [(1, "unfinished")]))
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (None, "c")])
    replaced_folders = table.folders({"0"})
    upsert(table, make(SCHEMA, [(1, "finished")]))
    assert_same_rows(table.read(), [(1, "finished"), (2, "b"), (None, "c")])
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]
    assert set(replaced_folders) < set(table.unused_folders())


def test_append_is_idempotent_per_batch_id(spark, table, make):
    append(table, make(SCHEMA, [(5, "first")]), batch="stream/0")
    append(
        Table(spark, table.path, ["key"], TWO_KEY_PARTITIONING),
        make(SCHEMA, [(5, "second")]),
        batch="stream/0",
    )
    assert_same_rows(table.read().filter("key = 5"), [(5, "first")])


def test_rejects_rows_outside_target_partitions_and_mismatched_partitioning(
    spark, table, make
):
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(make(SCHEMA, [(1, "stray")]), {"1"})
    with pytest.raises(ValueError, match="laid out"):
        upsert(
            Table(spark, table.path, ["key"], by_id_range("key", width=3)),
            make(SCHEMA, [(2, "twice")]),
        )
    assert_same_rows(table.read(), [(1, "a"), (2, "b"), (None, "c")])


def test_batch_reads_only_affected_partitions(spark, out_dir, make):
    times = [
        datetime(2021, 1, 5, 1),
        datetime(2021, 1, 5, 23),
        datetime(2021, 1, 6),
        datetime(2021, 2, 5),
        None,
    ]
    df = make("key int, time timestamp_ntz", enumerate(times))
    table = Table(spark, out_dir, ["key"], by_day("time"))
    append(table, df)
    affected_df = read_affected_partitions(table, df.filter("key IN (0, 4)"))
    assert len(affected_df.inputFiles()) == 2
    assert_same_rows(affected_df, [(0, times[0]), (1, times[1]), (4, None)])
    assert_same_rows(
        read_matching_rows(table, df.filter("key IN (0, 4)")),
        [(0, times[0]), (4, None)],
    )
    assert_same_rows(Table(spark, out_dir).read(), df)


def test_file_count_does_not_grow_with_task_count(spark, out_dir, make):
    df = make(
        "key int, time timestamp_ntz",
        [(n, datetime(2021, 1 + n % 5, 1 + n % 28)) for n in range(2000)],
    )
    table = Table(spark, out_dir, ["key"], by_month("time"))
    table.replace(df.repartition(32, "key"))
    assert len(table.read().inputFiles()) == 5


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_upsert_preserves_unmatched_rows_in_large_and_small_files(
    spark, out_dir, make, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(KeySet, "broadcast_bytes", broadcast_bytes)
    monkeypatch.setattr("galebook.sinks.table.SMALL_FILE_BYTES", 2000)
    table = Table(spark, out_dir, ["key"], by_id_range("key", width=1000))
    table.replace(make(SCHEMA, [(key, "old") for key in (*range(1010), 2000, None)]))
    updates = [(key, "new", True) for key in (*range(0, 1020, 5), None)]
    upsert(
        table,
        make("key long, text string, added boolean", updates),
        remove=make("key int", [(1,), (2000,)]),
    )
    assert_same_rows(
        table.read(),
        updates + [(key, "old", None) for key in range(2, 1010) if key % 5],
    )


def test_file_count_does_not_grow_with_upsert_count(spark, out_dir, make):
    table = Table(spark, out_dir, ["key"], by_id_range("key"))
    for key in range(5):
        upsert(table, make(SCHEMA, [(key, "new")]))
    assert (table.read().count(), len(table.read().inputFiles())) == (5, 2)
