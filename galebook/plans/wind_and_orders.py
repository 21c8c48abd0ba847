"""Analyses of orders against the wind forecast that need more than an equi-join on delivery start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import (
    HALF_HOUR,
    MINUTE,
    ceil_period_index,
    period_index,
    period_start,
)
from galebook.operators.as_of import join_as_of
from galebook.operators.joins import join_lookup
from galebook.operators.latest import deduplicate_by_id
from galebook.operators.medians import ranked_counts, ranked_median
from galebook.operators.ranges import (
    with_enclosing_blocks,
    explode_blocks,
    split_into_blocks,
)
from galebook.plans.forecast_orders import forecast_by_slot, read_forecast
from galebook.sources.datasets import read_dataset
from galebook.sources.feed import (
    get_forecast_issues,
    aggregate_max_by_slot,
    parse_feed_with_valid_slots,
)
from galebook.sources.orders import read_orders, read_timed_orders
from galebook.workspace import checkpoint

WIND_BAND_MW = 2000
MIN_CORRELATION_POINTS = 3

# Relative tolerance: means of identical values can differ by this much from floating-point rounding alone.
ROUNDING_TOLERANCE = 1e-13


def forecast_known_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the latest forecast for its delivery start, as of the order's entry time.

    Using a later forecast would introduce look-ahead bias. ``update_id`` and ``known_at`` identify the
    forecast issue. Orders with no forecast received by then are kept, with null forecast columns.
    """
    orders = read_orders(spark, data_dir, "delivery_start", "entered_at")
    forecasts = deduplicate_by_id(
        get_forecast_issues(read_dataset(spark, data_dir, "forecast_updates")),
        "update_id",
    )
    forecasts = forecasts.selectExpr(
        "slot AS delivery_start",
        "update_id",
        "received_at AS known_at",
        "latest AS forecast_mw",
    )
    joined = join_as_of(
        orders,
        forecasts,
        ["delivery_start"],
        "entered_at",
        "known_at",
        tie_break=["update_id"],
    )
    return joined.select("record_id", "update_id", "known_at", "forecast_mw")


def wind_over_delivery_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum cleaned forecast over each order's delivery window [start, end).

    The forecast at the start is not representative of a long delivery. ``time_count`` is the number of
    forecast timestamps in the window. Orders that do not end after they start are excluded.
    """
    orders = read_orders(
        spark,
        data_dir,
        "delivery_start",
        "delivery_end",
        where="delivery_end > delivery_start",
    )
    # Forecast timestamps are minute-aligned, so represent each window as the range of minutes starting in it.
    windows = checkpoint(
        orders.select(
            "record_id",
            ceil_period_index("delivery_start", MINUTE).alias("start"),
            ceil_period_index("delivery_end", MINUTE).alias("stop"),
        )
    )
    wind = forecast_by_slot(read_forecast(spark, data_dir)).select(
        period_index("slot", MINUTE).alias("minute"),
        F.col("forecast_mean").alias("wind"),
    )
    wind_per_block = (
        with_enclosing_blocks(wind.dropna(), "minute")
        .groupBy("level", "block")
        .agg(
            *(
                F.expr(f"{function}(wind) AS {function}_wind")
                for function in ("count", "sum", "min", "max")
            )
        )
    )
    blocks = split_into_blocks(
        windows.select("start", "stop").distinct(), "start", "stop"
    )
    wind_per_window = (
        join_lookup(blocks, wind_per_block, ["level", "block"])
        .groupBy("start", "stop")
        .agg(
            F.expr("sum(count_wind) AS time_count"),
            F.expr("sum(sum_wind) / sum(count_wind) AS mean_mw"),
            F.expr("min(min_wind) AS min_mw"),
            F.expr("max(max_wind) AS max_mw"),
        )
    )
    joined = join_lookup(windows, wind_per_window, ["start", "stop"], "left")
    return joined.drop("start", "stop").fillna(0, subset=["time_count"])


def committed_volume_by_half_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the power committed by executed orders per product at each half hour in the forecast's time range.

    An order is active over [start, end). Half hours with no active order are omitted.

    Volumes are aggregated per block of half hours before the blocks are exploded. Each order thus produces
    only a few rows regardless of duration, and volumes are never subtracted, which would leave rounding errors.
    """
    forecast_bounds = parse_feed_with_valid_slots(
        read_dataset(spark, data_dir, "forecast_raw")
    ).agg(
        ceil_period_index(F.min("slot"), HALF_HOUR),
        period_index(F.max("slot"), HALF_HOUR) + 1,
    )
    grid_start, grid_stop = (F.lit(bound or 0) for bound in forecast_bounds.first())
    executed = read_timed_orders(
        spark,
        data_dir,
        "product",
        "delivery_end",
        "volume",
        where="volume > 0 AND delivery_end > delivery_start",
    )
    windows = executed.select(
        "product",
        "volume",
        F.greatest(ceil_period_index("delivery_start", HALF_HOUR), grid_start).alias(
            "start"
        ),
        F.least(ceil_period_index("delivery_end", HALF_HOUR), grid_stop).alias("stop"),
    )
    block_totals = (
        split_into_blocks(windows, "start", "stop")
        .groupBy("product", "level", "block")
        .agg(F.count("*").alias("orders"), F.sum("volume").alias("volume"))
    )
    half_hour_totals = (
        explode_blocks(block_totals, "half_hour")
        .groupBy("product", "half_hour")
        .agg(
            F.sum("orders").alias("active_orders"),
            F.sum("volume").alias("committed_mw"),
        )
    )
    slot = period_start("half_hour", HALF_HOUR).alias("slot")
    return half_hour_totals.select("product", slot, "active_orders", "committed_mw")


def wind_volume_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each product's mean executed volume per order with the initial wind forecast.

    Each delivery start with both values is one data point, so starts with many orders are not overweighted.
    ``pearson`` and ``slope`` are null with fewer than three points, or if either variable is constant.
    """
    points = (
        read_timed_orders(spark, data_dir, "product", "volume")
        .groupBy("product", "delivery_start")
        .agg(F.avg("volume").alias("volume"))
        .filter("volume IS NOT NULL")
        .join(_read_wind_by_start(spark, data_dir), "delivery_start")
    )
    is_defined = F.expr(
        f"count(*) >= {MIN_CORRELATION_POINTS} AND max(wind) > min(wind)"
        f" AND max(volume) - min(volume) > {ROUNDING_TOLERANCE} * max(abs(volume))"
    )
    pearson = F.try_divide(
        F.covar_pop("wind", "volume"), F.stddev_pop("wind") * F.stddev_pop("volume")
    )
    return points.groupBy("product").agg(
        F.count("*").alias("point_count"),
        F.when(is_defined, pearson).alias("pearson"),
        F.when(is_defined, F.regr_slope("volume", "wind")).alias("slope"),
    )


def price_by_wind_band(
    spark: SparkSession, data_dir: str, band_mw: int = WIND_BAND_MW
) -> DataFrame:
    """Compute the share of executed orders and their prices per product and wind forecast band.

    Prices are the volume-weighted mean and the exact median of the executed orders' first bid price.
    The ``band_mw`` output column is the lower bound of the band.
    """
    orders = read_timed_orders(
        spark,
        data_dir,
        "product",
        "volume",
        "P1",
        where="P1 IS NOT NULL AND volume >= 0",
    )
    band = F.try_multiply(F.floor(F.col("wind") / band_mw), F.lit(band_mw)).alias(
        "band_mw"
    )
    wind_bands = _read_wind_by_start(spark, data_dir).select("delivery_start", band)
    orders_with_band = join_lookup(orders, wind_bands, ["delivery_start"])
    price_counts = ranked_counts(
        orders_with_band.withColumn(
            "executed_price", F.expr("if(volume > 0, P1, NULL)")
        ),
        ["product", "band_mw"],
        "executed_price",
        orders=F.count("*"),
        volume=F.sum("volume"),
    )
    return price_counts.groupBy("product", "band_mw").agg(
        F.expr("sum(orders) AS order_count"),
        F.expr("sum(value_count) / sum(orders) AS executed_share"),
        F.expr(
            "try_divide(sum(executed_price * volume), sum(volume)) AS weighted_price"
        ),
        ranked_median("executed_price").alias("median_price"),
    )


def _read_wind_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum initial forecast per slot, dropping nulls rather than interpolating."""
    max_forecast = aggregate_max_by_slot(
        read_dataset(spark, data_dir, "forecast_raw"), "initial"
    )
    return max_forecast.dropna().toDF("delivery_start", "wind")
