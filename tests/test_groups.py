"""Tests for co-locating the rows of each group and isolating skewed groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from galebook.operators.groups import (
    deduplicate_and_flag_singletons,
    split_skewed_groups,
)
from tests.compare import assert_same_rows


def test_only_groups_with_large_row_share_are_skewed(spark):
    df = spark.range(10_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS number"
    )
    non_skewed_df, skewed_df = split_skewed_groups(df, ["number"])
    assert_same_rows(skewed_df.groupBy("number").count(), [(-1, 2000), (None, 2000)])
    assert non_skewed_df.count() == 6000
    assert [
        split_df.count() for split_df in split_skewed_groups(df.limit(0), ["number"])
    ] == [0, 0]


def test_deduplication_colocates_rows_by_partition_and_flags_singletons(make):
    distinct_rows = [
        (number, part) for number in range(1000) for part in range(1 + (number < 10))
    ]
    df = make("number int, part int", distinct_rows + distinct_rows[::3]).repartition(8)
    deduplicated_df = deduplicate_and_flag_singletons(
        df, ["number", "part"], ["number"], F.col("number") % 50
    )
    actual = deduplicated_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(number, part, number >= 10) for number, part in distinct_rows],
    )
    assert len({(row.task, row.number % 50) for row in actual}) < 50 + len(
        {row.task for row in actual}
    )
