"""Test lookup joins, as-of joins, range joins and connected components against brute-force results."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from pyspark.sql import functions as F

from galebook.operators.as_of import join_as_of
from galebook.operators.components import connected_components
from galebook.operators.joins import Lookup
from galebook.operators.key_set import KeySet
from galebook.operators.latest import latest_per_key, deduplicate_by_id
from galebook.operators.ranges import (
    PIECE_SIZE,
    with_enclosing_blocks,
    explode_blocks,
    split_into_blocks,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.series import seeds


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_broadcast_and_salted_lookups_return_same_rows(make, broadcast_bytes):
    rows = [(1, number % 7) for number in range(30)] + [(2, 0), (3, 0), (None, 0)]
    lookup_rows = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")]
    lookup_df = make("key int, name string", lookup_rows)
    lookup = Lookup(
        lookup_df, ["key"], broadcast_bytes=broadcast_bytes, rows_per_shard=5
    )
    matched_rows = [
        (*row, name) for row in rows for key, name in lookup_rows if key == row[0]
    ]
    expected_by_join_type = {
        "inner": matched_rows,
        "left": [*matched_rows, (3, 0, None)],
        "left_semi": [row for row in rows if row[0] != 3],
        "left_anti": [(3, 0)],
    }
    for join_type, expected in expected_by_join_type.items():
        joined_df = lookup.join(make("key int, number int", rows), join_type)
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (
            broadcast_bytes == 0
        )
        assert_same_rows(joined_df, expected)


def test_hot_key_is_distributed_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr("id", "if(id % 10 = 0, id, 0) AS key")
    lookup = Lookup(
        spark.range(20_000).toDF("key"), ["key"], broadcast_bytes=0, rows_per_shard=200
    )
    partition_sizes = (
        lookup.join(skewed_df).groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(size for _, size in partition_sizes) == 20_000
    assert max(size for _, size in partition_sizes) < 0.4 * 20_000


def test_latest_per_key_returns_entire_row_and_aggregates_before_shuffle(make):
    rows = [(1, 1, "old"), (1, 2, None), (1, None, "undated"), (None, None, "alone")]
    latest_df = latest_per_key(
        make("key int, version int, text string", rows), ["key"], ["version"]
    )
    assert "Partial" in get_physical_plan(latest_df).partition("Exchange")[2]
    assert_same_rows(latest_df, [(1, 2, None), (None, None, "alone")])


@given(seeds)
def test_as_of_join(make, seed):
    rng = random.Random(seed)

    def generate_events(count):
        return [
            (n, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([*range(8), None]))
            for n in range(count)
        ]

    rows = generate_events(80)
    states = generate_events(20)
    expected = []
    for row_id, key, time in rows:
        candidates = [
            (ts, n)
            for n, state_key, ts in states
            if state_key == key and None not in (key, time, ts) and ts <= time
        ]
        expected.append(
            (row_id, key, time, *reversed(max(candidates, default=(None, None))))
        )
    left_df = make("id int, key int, time int", rows)
    right_df = make("state int, key int, since int", states)
    assert_same_rows(
        join_as_of(left_df, right_df, ["key"], "time", "since", tie_break=["state"]),
        expected,
    )


def test_blocks_cover_each_point_in_range_exactly_once(make):
    ranges = [(start, stop) for start in range(-3, 18) for stop in range(-3, 18)] + [
        (5, 4 * PIECE_SIZE + 3)
    ]
    blocks_df = split_into_blocks(
        make("start long, stop long", ranges), "start", "stop"
    )
    expected = [
        (start, stop, point) for start, stop in ranges for point in range(start, stop)
    ]
    assert_same_rows(
        explode_blocks(blocks_df, "point").select("start", "stop", "point"), expected
    )

    points_df = with_enclosing_blocks(
        make("point long", [(point,) for point in range(-5, 20)]), "point"
    )
    joined_df = blocks_df.join(points_df, ["level", "block"]).select(
        "start", "stop", "point"
    )
    assert_same_rows(joined_df, [row for row in expected if row[2] < 20])


def test_block_count_is_logarithmic_in_range_length(make):
    assert (
        split_into_blocks(
            make("start long, stop long", [(1, 52_596_001)]), "start", "stop"
        ).count()
        <= 2 * 26
    )


@pytest.mark.parametrize("edges_per_block", [1, 1_000_000])
def test_connected_components_of_chain_star_and_cycle(make, edges_per_block):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000), (2000, 2000)]
    components_df = connected_components(
        make("a long, b long", chain + star + cycle), edges_per_block
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert_same_rows(summary_df, [(0, 300, 301), (1000, 1099, 100), (2000, 2002, 3)])


def test_query_planning_handles_many_iterations_with_small_blocks(spark):
    chain_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    components_df = connected_components(chain_df, edges_per_block=2)
    assert_same_rows(
        components_df.groupBy("component").count().select("count"), [(301,)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 4096, 1 << 20])
def test_key_set_is_exact_with_saturated_unsaturated_or_no_filter(
    make, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(KeySet, "broadcast_bytes", broadcast_bytes)
    rows = [
        (number, name, "text")
        for number in (*range(-600, 600), None)
        for name in ("a", None)
    ]
    lookup_keys = [
        (number, None) for number in (*range(-600, 600, 2), None, 0, 1 << 40)
    ]
    key_set = KeySet(make("number long, name string", lookup_keys))
    df = make("number int, name string, text string", rows)
    unshuffled_df, shuffled_df = key_set.others(df)
    assert_same_rows(
        key_set.members(df), [row for row in rows if row[:2] in lookup_keys]
    )
    assert_same_rows(
        unshuffled_df.union(shuffled_df),
        [row for row in rows if row[:2] not in lookup_keys],
    )
    assert (shuffled_df.count() < 20) == (broadcast_bytes > 0)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplicates_wide_rows(make, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(KeySet, "broadcast_bytes", broadcast_bytes)
    rows = [(row_id, f"row {row_id}") for row_id in (None, *range(500))]
    assert_same_rows(
        deduplicate_by_id(
            make("id long, text string", rows + rows[::3] * 2), "id", wide=True
        ),
        rows,
    )
