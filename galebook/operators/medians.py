"""Exact medians for arbitrarily large groups.

Spark's ``median`` collects all distinct values of a group in a single task. This module instead counts
the values, ranks them across many tasks, and selects the middle ones with a regular aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galebook.operators.series import ChunkedSeries


def ranked_counts(
    df: DataFrame, key_cols: Sequence[str], value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, as input for :func:`ranked_median`.

    ``value_count`` is the number of rows with that value, or 0 for null. ``extra_aggs`` are additional
    aggregates over the same rows, so the median and any sums can be computed in a single pass.
    """
    counts_df = df.groupBy(*key_cols, value_col).agg(
        F.count(value_col).alias("value_count"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    return ChunkedSeries.by_rank(counts_df, key_cols, [value_col]).scan(
        sums=["value_count"]
    )


def ranked_median(value_col: str) -> Column:
    """Return an aggregate expression for each group's median over the output of :func:`ranked_counts`.

    A middle value has at most half of the rows on either side of it. There are one or two
    such values; if there are two, they are averaged.
    """
    count_below = F.col("running_value_count") - F.col("value_count")
    count_above = F.col("total_value_count") - F.col("running_value_count")
    return F.avg(
        F.when(
            2 * F.greatest(count_below, count_above) <= F.col("total_value_count"),
            F.col(value_col),
        )
    )
