"""Jobs for high-frequency, irregular time series from wind farm meters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import half_hour_start, on_half_hour
from galebook.operators.dense_median import with_dense_median
from galebook.operators.interpolate import interpolate_by_position
from galebook.sources.feed import SITE_SLOT, read_site_series
from galebook.sources.meters import read_readings


def interpolate_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate each site's missing power values by row position.

    Each timestamped reading is returned once, and ``was_filled`` flags imputed values. Gaps of any
    length are filled. Trailing nulls are forward-filled, and leading nulls stay null.
    """
    readings = read_readings(spark, data_dir).withColumn(
        "missing", F.col("power_mw").isNull()
    )
    interpolated = interpolate_by_position(
        readings, ["power_mw"], "read_at", keys=["site_id"], tie_break=["reading_id"]
    )
    return interpolated.withColumn(
        "was_filled", F.expr("missing AND power_mw IS NOT NULL")
    ).drop("missing")


def rolling_median_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's exact median power over a trailing six-hour window, per site.

    This smooths the series and is robust to spikes. Readings with the same timestamp share a window frame,
    which excludes readings exactly six hours old. ``value_count`` counts the frame's non-null values.
    """
    medians = with_dense_median(
        read_readings(spark, data_dir), "read_at", "power_mw", keys=["site_id"]
    )
    return medians.selectExpr(
        "reading_id", "site_id", "read_at", "value_count", "median AS median_mw"
    )


def aggregate_half_hourly_power(readings: DataFrame) -> DataFrame:
    """Average the non-null power readings per site and half hour as ``metered_mw``."""
    return (
        readings.filter("power_mw IS NOT NULL")
        .groupBy("site_id", half_hour_start("read_at").alias("slot"))
        .agg(F.avg("power_mw").alias("metered_mw"))
    )


def reconcile_meters_with_outturn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported outturn with meter readings per site and UTC day.

    Half hours are counted as present in both sources, the meter only or the feed only. Energy totals
    include only those present in both, so missing data in one source is not reported as a discrepancy.
    """
    metered = aggregate_half_hourly_power(read_readings(spark, data_dir))
    reported = (
        read_site_series(spark, data_dir, "outturn")
        .filter(on_half_hour("slot"))
        .dropna()
    )
    in_both_sources = "metered_mw IS NOT NULL AND outturn IS NOT NULL"
    return (
        metered.join(reported, list(SITE_SLOT), "full")
        .groupBy("site_id", F.to_date("slot").alias("reading_date"))
        .agg(
            F.expr(f"count_if({in_both_sources}) AS both_count"),
            F.expr("count_if(outturn IS NULL) AS meter_only"),
            F.expr("count_if(metered_mw IS NULL) AS feed_only"),
            F.expr(
                f"sum(metered_mw / 2) FILTER (WHERE {in_both_sources}) AS metered_mwh"
            ),
            F.expr(
                f"sum(outturn / 2) FILTER (WHERE {in_both_sources}) AS reported_mwh"
            ),
        )
    )
