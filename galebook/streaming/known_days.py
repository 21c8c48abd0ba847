"""Determine which date ranges of stored rows to reprocess for a batch of meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.operators.joins import join_lookup
from galebook.sinks.merging import read_matching_rows, read_affected_partitions, upsert
from galebook.sinks.table import Table, by_id_range
from galebook.workspace import checkpoint


class MeterCoverage:
    """Track each site's ranges of consecutive days with at least one non-null reading.

    A meter with no full-day outage takes a single row, however long its history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.runs = Table(spark, path, ["site_id", "first_day"], by_id_range("site_id"))

    def around(self, readings_df: DataFrame, table: Table, time_col: str) -> DataFrame:
        """Record the days in ``readings_df`` and return its sites' rows from ``table`` on and around those days.

        Each day is extended to the nearest other day with a value on either side. ``stretch`` identifies a
        site's resulting contiguous ranges, so that rows are not treated as adjacent across skipped days.
        """
        by_site_day = readings_df.groupBy("site_id", F.to_date("read_at").alias("day"))
        batch_days_df = checkpoint(
            by_site_day.agg((F.count("power_mw") > 0).alias("known"))
        )
        bounds_df = (
            batch_days_df.join(self._add(batch_days_df), "site_id", "left")
            .groupBy("site_id", "day")
            .agg(
                F.expr(
                    "coalesce(max(if(first_day < day, least(last_day, day - 1), NULL)), day) AS since"
                ),
                F.expr(
                    "coalesce(min(if(last_day > day, greatest(first_day, day + 1), NULL)), day) AS until"
                ),
            )
        )
        ranges_df = _merge_day_ranges(
            bounds_df.selectExpr("site_id", "since AS first_day", "until AS last_day")
        )
        scan_days_df = checkpoint(
            ranges_df.selectExpr(
                "site_id",
                "first_day AS stretch",
                "explode(sequence(first_day, last_day)) AS day",
            )
        )
        stored_df = read_affected_partitions(
            table, scan_days_df.select(F.col("day").alias(time_col))
        )
        return join_lookup(
            stored_df.withColumn("day", F.to_date(time_col)),
            scan_days_df,
            ["site_id", "day"],
        ).drop("day")

    def _add(self, batch_days_df: DataFrame) -> DataFrame:
        """Upsert the ``known`` days and return all date ranges for the sites in ``batch_days_df``."""
        new_df = batch_days_df.filter("known").selectExpr(
            "site_id", "day AS first_day", "day AS last_day"
        )
        stored_df = (
            read_matching_rows(self.runs, batch_days_df, ["site_id"])
            if self.runs.exists()
            else new_df.limit(0)
        )
        merged_df = checkpoint(_merge_day_ranges(new_df.unionByName(stored_df)))
        upsert(self.runs, merged_df, remove=stored_df)
        return merged_df


def _merge_day_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge each site's overlapping or adjacent date ranges. The number of calendar days bounds the window size."""
    window_spec = "PARTITION BY site_id ORDER BY first_day, last_day"
    prev_max_end = f"max(last_day) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    starts_df = ranges_df.selectExpr(
        "*", f"if(first_day <= {prev_max_end} + 1, NULL, first_day) AS opens"
    )
    labelled_df = starts_df.selectExpr(
        "site_id", f"max(opens) OVER ({window_spec}) AS start", "last_day"
    )
    return labelled_df.groupBy("site_id", F.col("start").alias("first_day")).agg(
        F.max("last_day").alias("last_day")
    )
