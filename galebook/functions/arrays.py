"""Prefix scan and binary search on array columns, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from galebook.functions.values import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in O(log n) passes, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda array: F.aggregate(_powers_of_two(F.size(array)), array, scan_step),
    )


def count_below(sorted_values: Column, limit: Column) -> Column:
    """Count the elements less than ``limit`` in an ascending array, using binary search."""

    def search_step(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, count + step - 1) < limit, count + step
        ).otherwise(count)

    return F.aggregate(
        F.reverse(_powers_of_two(F.size(sorted_values))), F.lit(0), search_step
    )


def _powers_of_two(limit: Column) -> Column:
    """Return the array ``[1, 2, 4, ...]``, including at least every power of two up to ``limit``."""
    powers = F.array(*(F.lit(1 << exponent) for exponent in range(31)))
    return F.slice(powers, 1, F.log2(limit + 1.5).cast("int") + 1)
