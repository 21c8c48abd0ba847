"""Aggregations of the order archive by block, day, week and trading unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galebook.functions.calendar import (
    day_key,
    iso_year,
    trading_block,
    trading_day,
    week_start,
)
from galebook.functions.parsing import truncate_to_int
from galebook.operators.dense_median import with_dense_median
from galebook.plans.forecast_orders import delivery_totals, read_forecast
from galebook.sources.orders import read_orders, read_timed_orders

EXCHANGE_ZONE = "Europe/London"


def trading_block_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecast and volume per trading day and four-hour block, the market's trading period.

    Like the daily table, this sums over joined forecast-order pairs, but it uses the deduplicated
    archived orders.
    """
    block_keys = (
        trading_day("delivery_start").alias("trading_day"),
        trading_block("delivery_start").alias("EFA"),
    )
    return (
        _read_delivery_totals(spark, data_dir)
        .groupBy(*block_keys)
        .agg(
            F.sum("pair_count").alias("pair_count"),
            F.sum("paired_forecast").alias("forecast_sum"),
            F.sum("paired_volume").alias("volume_sum"),
        )
    )


def daily_totals_counted_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecast and volume per UTC day without double counting from join fan-out.

    Only timestamps with both a forecast and an order are included. Each contributes its mean forecast
    once and each archived order once, so days with different order counts are comparable.
    """
    return (
        _read_delivery_totals(spark, data_dir)
        .groupBy(F.to_date("delivery_start").alias("delivery_date"))
        .agg(
            F.count("*").alias("time_count"),
            F.sum("order_count").alias("order_count"),
            F.sum("forecast_mean").alias("forecast_sum"),
            F.sum("volume").alias("volume_sum"),
        )
    )


def local_clock_block_totals(
    spark: SparkSession, data_dir: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Count orders and sum their volume per trading day and block in the time zone ``zone``.

    During daylight saving time, the exchange's blocks are offset by an hour from the core tables' UTC
    blocks. ``utc_differs`` counts orders whose local and UTC blocks differ, and ``given_differs`` counts
    orders whose reported ``EFA`` differs from the local block.
    """
    orders = read_timed_orders(spark, data_dir, "volume", "EFA").withColumn(
        "local_start", F.convert_timezone(F.lit("UTC"), F.lit(zone), "delivery_start")
    )
    block_columns = {
        "trading_day": trading_day("local_start"),
        "local_block": trading_block("local_start"),
        "utc_block": trading_block("delivery_start"),
    }
    return (
        orders.withColumns(block_columns)
        .groupBy("trading_day", "local_block")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("volume").alias("volume_sum"),
            F.expr("count_if(EFA != local_block) AS given_differs"),
            F.expr("count_if(utc_block != local_block) AS utc_differs"),
        )
    )


def week_over_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum executed volume per product, ISO year and week for week-over-week comparison.

    ``previous_volume`` is the previous calendar week's volume, or null if that week had no orders.
    ``year_to_date`` is the running total for the ISO year, including the current week.
    """
    weekly_totals = (
        read_timed_orders(spark, data_dir, "product", "volume")
        .groupBy("product", week_start("delivery_start").alias("monday"))
        .agg(
            F.count("*").alias("order_count"),
            F.expr("coalesce(sum(volume), 0) AS volume_sum"),
        )
        .withColumn("iso_year", iso_year("monday"))
    )
    # Window partitions hold one row per week, regardless of how many orders a product has.
    previous_week_window = (
        Window.partitionBy("product")
        .orderBy(F.unix_date("monday"))
        .rangeBetween(-7, -7)
    )
    year_to_date_window = Window.partitionBy("product", "iso_year").orderBy("monday")
    return weekly_totals.select(
        "product",
        "iso_year",
        F.weekofyear("monday").alias("week"),
        "order_count",
        "volume_sum",
        F.max("volume_sum").over(previous_week_window).alias("previous_volume"),
        F.sum("volume_sum").over(year_to_date_window).alias("year_to_date"),
    )


def order_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute order totals for every combination of month, product and trading block.

    Distinct counts of trading units are not additive, so all subtotals are included. ``rolled_up`` is
    the grouping ID bitmask (month 4, product 2, block 1), which distinguishes a subtotal from a null product.
    """
    month = F.substring(day_key("delivery_start"), 1, 7).alias("delivery_month")
    # The cube expands its input eightfold, so pre-aggregate to one row per cell and trading unit.
    portfolio_totals = (
        read_timed_orders(spark, data_dir, "product", "Portfolio", "volume")
        .groupBy(
            month, "product", trading_block("delivery_start").alias("EFA"), "Portfolio"
        )
        .agg(F.count("*").alias("orders"), F.sum("volume").alias("volume"))
    )
    dimensions = ("delivery_month", "product", "EFA")
    cube = portfolio_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("orders").alias("order_count"),
        F.count_distinct("Portfolio").alias("portfolio_count"),
        F.sum("volume").alias("volume_sum"),
    )
    return cube.select(
        "rolled_up", *dimensions, "order_count", "portfolio_count", "volume_sum"
    )


def rolling_median_by_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading unit's volume per delivery time, with its trailing six-hour median.

    This is the core rolling median per unit, without the forecast. Each order's volume is first truncated
    to whole MW, and timestamps at which the unit has no order are not in the window frame.
    """
    volume_totals = (
        read_timed_orders(spark, data_dir, "Portfolio", "volume")
        .groupBy("Portfolio", "delivery_start")
        .agg(F.sum(truncate_to_int("volume")).alias("executed_volume"))
    )
    # Orders may start at any microsecond, so the number of rows in a window frame is unbounded.
    medians = with_dense_median(
        volume_totals, "delivery_start", "executed_volume", keys=["Portfolio"]
    )
    return medians.select(
        *volume_totals.columns, F.col("median").alias("rolling_median")
    )


def _read_delivery_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_orders(spark, data_dir, "delivery_start", "volume")
    return delivery_totals(read_forecast(spark, data_dir), orders)
