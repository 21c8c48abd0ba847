"""Quantile sketches over sliding time windows with any number of rows.

Sketches do not support deletion, so time is split into periods of the same length as the window. Each window
then consists of the values that entered since its period began and those that expire before its period ends.
Both are cumulative merges, so the cost per window is independent of how many timestamps it contains.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from galebook.functions.calendar import seconds_since_origin, interval, period_index
from galebook.workspace import checkpoint


def rolling_sketches(
    df: DataFrame, time_col: str, value_col: str, span: timedelta, size: int
) -> DataFrame:
    """Return one row per distinct timestamp t, with a KLL ``sketch`` of the values in ``(t - span, t]``."""
    sketches_df = checkpoint(
        df.groupBy(time_col).agg(
            F.kll_sketch_agg_double(value_col, size).alias("sketch")
        )
    )
    events_df = (
        sketches_df.withColumn("expiry", F.col(time_col) + interval(span))
        .selectExpr(
            f"stack(2, {time_col}, sketch, NULL, expiry, NULL, sketch) AS (at, entering, leaving)"
        )
        .withColumns(
            {"period": period_index("at", span), "second": seconds_since_origin("at")}
        )
    )
    entering_agg, leaving_agg = (
        F.kll_merge_agg_double(name, size) for name in ("entering", "leaving")
    )

    # Merge within each second, then across seconds, so time resolution bounds the partition size of both windows.
    second_window = Window.partitionBy("second")
    period_window = Window.partitionBy("period")
    within_second_df = events_df.withColumns(
        {
            "entered": entering_agg.over(second_window.orderBy("at")),
            "staying": leaving_agg.over(
                _before(second_window.orderBy(F.desc("at"), F.isnull("entering")))
            ),
        }
    )
    seconds_df = events_df.groupBy("period", "second").agg(
        entering_agg.alias("entering"), leaving_agg.alias("leaving")
    )
    across_seconds_df = seconds_df.select(
        "second",
        entering_agg.over(_before(period_window.orderBy("second"))).alias(
            "entered_earlier"
        ),
        leaving_agg.over(_before(period_window.orderBy(F.desc("second")))).alias(
            "staying_longer"
        ),
    )
    merged_sketch = reduce(
        F.kll_sketch_merge_double,
        ["entered", "staying", "entered_earlier", "staying_longer"],
    )
    joined_df = within_second_df.filter("entering IS NOT NULL").join(
        across_seconds_df.hint("merge"), "second"
    )
    return joined_df.select(F.col("at").alias(time_col), merged_sketch.alias("sketch"))


def _before(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)
