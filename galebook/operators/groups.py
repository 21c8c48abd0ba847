"""Co-locate each group's rows in one task, except for groups large enough to cause skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galebook.operators.latest import deduplicate_by_id
from galebook.operators.series import CHUNKS_PER_TASK, SAMPLES_PER_CHUNK
from galebook.workspace import checkpoint_and_count


def split_skewed_groups(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular groups and skewed groups larger than a series chunk. ``df`` is computed once.

    Group sizes are estimated from a sample, but a group is never split across the two outputs. The number
    of skewed groups is bounded by the chunk count, regardless of row count. Null is a valid group key.
    """
    checkpointed, row_count = checkpoint_and_count(df)
    num_chunks = CHUNKS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    group_hash = F.xxhash64(*group_cols)
    sample = checkpointed.sample(
        min(1.0, SAMPLES_PER_CHUNK * num_chunks / (row_count or 1)), seed=0
    )
    skewed_groups = (
        sample.groupBy(group_hash).count().filter(F.col("count") > SAMPLES_PER_CHUNK)
    )
    is_skewed = group_hash.isin([value for value, _ in skewed_groups.collect()])
    return checkpointed.filter(~is_skewed), checkpointed.filter(is_skewed)


def deduplicate_and_flag_singletons(
    df: DataFrame, key: Sequence[str], group_cols: Sequence[str], partition: Column
) -> DataFrame:
    """Deduplicate by ``key`` and set ``alone`` on rows guaranteed to be the only row in their group.

    ``group_cols`` must be part of ``key``, rows sharing a ``key`` must be exact duplicates, and each group must
    belong to one ``partition``. A single shuffle removes duplicates, counts the groups and leaves each
    partition in few tasks, so that it can be written without another shuffle.
    """
    regular_df, skewed_df = (
        part.withColumn("_partition", partition)
        for part in split_skewed_groups(df, group_cols)
    )
    regular_df = deduplicate_by_id(
        regular_df.repartitionByRange("_partition", *group_cols), "_partition", *key
    )
    regular_df = regular_df.withColumn(
        "alone", F.count("*").over(Window.partitionBy("_partition", *group_cols)) == 1
    )
    # Skewed groups are deduplicated before rebalancing and stay distributed across many tasks.
    skewed_df = (
        deduplicate_by_id(skewed_df, *key)
        .hint("rebalance", "_partition")
        .withColumn("alone", F.lit(False))
    )
    return regular_df.unionByName(skewed_df).drop("_partition")
