"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galebook.operators.joins import count_and_size, join_null_safe
from galebook.operators.key_set import KeySet
from galebook.workspace import checkpoint


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key. Nulls sort lowest.

    Spark applies the rank limit in each task before the shuffle, so a task emits only one
    candidate per key, regardless of how many versions the key has.
    """
    latest_first_window = Window.partitionBy(*key_cols).orderBy(
        *map(F.desc, order_cols)
    )
    return (
        df.withColumn("_rank", F.row_number().over(latest_first_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_by_id(
    df: DataFrame, *id_cols: str, wide: bool = False, position: Column | None = None
) -> DataFrame:
    """Keep one row per id, assuming that rows with the same ``id_cols`` are identical.

    Sorting by id is cheaper than ``distinct``, which hashes and compares every column. For ``wide``
    rows that are cheap to re-read, the ids are counted first to avoid shuffling rows that have no duplicate.
    If ``position`` is given, it must be unique per row and stable across reads, and is used to find the first
    occurrence of each duplicated id. If those can be broadcast, the wide rows are read once instead of twice
    and are not shuffled.
    """
    if not wide:
        return latest_per_key(df, id_cols, id_cols)
    position_aggs = [] if position is None else [F.min(position).alias("_first")]
    counts_df = df.groupBy(*id_cols).agg(F.count("*").alias("_copies"), *position_aggs)
    duplicate_ids_df = checkpoint(counts_df.filter("_copies > 1").drop("_copies"))
    if (
        position is not None
        and count_and_size(duplicate_ids_df)[1] <= KeySet.broadcast_bytes
    ):
        joined_df = join_null_safe(df, F.broadcast(duplicate_ids_df), id_cols, "left")
        return joined_df.filter(
            F.col("_first").isNull() | (F.col("_first") == position)
        ).drop("_first")
    unique_df, candidates_df = KeySet(duplicate_ids_df.select(*id_cols)).split(df)
    return unique_df.unionByName(latest_per_key(candidates_df, id_cols, id_cols))
