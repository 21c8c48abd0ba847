"""Approximate aggregations using mergeable sketches: KLL for quantiles, HLL for distinct counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import SIX_HOURS, week_start
from galebook.operators.rolling_sketch import rolling_sketches
from galebook.sinks.targets import store
from galebook.sources.datasets import read_dataset
from galebook.sources.feed import read_site_series
from galebook.sources.orders import read_timed_orders, parse_orders

# These sketch sizes give a rank error of about 0.3% and a distinct count error of about 0.8%.
KLL_K = 1024
HLL_LG_K = 14

ERROR_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
FREQUENT_PERCENT = 1


def approx_rolling_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median volume of executed orders over the six hours up to each delivery start.

    This measures typical trade size, whereas the core table uses summed volumes. ``value_count`` is
    exact, and the estimate's rank error is within 1%.
    """
    executed = read_timed_orders(spark, data_dir, "volume", where="volume > 0")
    sketches = rolling_sketches(executed, "delivery_start", "volume", SIX_HOURS, KLL_K)
    return sketches.select(
        "delivery_start", *_read_sketch("value_count", {"median_volume": 0.5})
    )


def daily_error_sketches(series: DataFrame) -> DataFrame:
    """Build one KLL ``sketch`` per ``day`` of the latest forecast's errors."""
    errors = series.selectExpr(
        "to_date(slot) AS day", "latest - outturn AS error"
    ).dropna()
    return errors.groupBy("day").agg(
        F.kll_sketch_agg_double("error", KLL_K).alias("sketch")
    )


def estimate_error_quantiles(daily_sketches: DataFrame) -> DataFrame:
    """Estimate weekly and overall error quantiles from any subset of :func:`daily_error_sketches` rows."""
    weeks = daily_sketches.withColumn("week_start", week_start("day")).rollup(
        "week_start"
    )
    merged = weeks.agg(F.kll_merge_agg_double("sketch", KLL_K).alias("sketch"))
    return merged.select("week_start", *_read_sketch("error_count", ERROR_QUANTILES))


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the 5%, 50% and 95% quantiles of the sites' latest forecast minus outturn, per week.

    The row with a null ``week_start`` covers all weeks. Writes ``daily_error_sketches`` so that
    :func:`estimate_error_quantiles` can query any date range without rescanning the feed.
    """
    sketches = daily_error_sketches(
        read_site_series(spark, data_dir, "latest", "outturn")
    )
    return estimate_error_quantiles(store(sketches, out_dir, "daily_error_sketches"))


def daily_id_sketches(records: DataFrame) -> DataFrame:
    """Build HLL sketches of ``orders`` and ``trades`` per delivery ``day``. Duplicates have no effect."""
    orders = parse_orders(records, "delivery_start", "OrderID", "TradeID").filter(
        "delivery_start IS NOT NULL"
    )
    return orders.groupBy(F.to_date("delivery_start").alias("day")).agg(
        F.hll_sketch_agg(F.expr("nullif(OrderID, '')"), HLL_LG_K).alias("orders"),
        F.hll_sketch_agg(F.expr("nullif(TradeID, '')"), HLL_LG_K).alias("trades"),
    )


def estimate_distinct_counts(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct orders and trades from any :func:`daily_id_sketches` rows."""
    periods = daily_sketches.withColumn("monday", week_start("day")).selectExpr(
        "stack(3, 'day', day, 'week', monday, 'all', NULL) AS (grain, period_start)",
        "orders",
        "trades",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("order_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("trade_estimate"),
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct order and trade counts per delivery day, per week and overall.

    An order may span days, so daily counts are not additive. Writes ``daily_id_sketches`` instead, so
    that :func:`estimate_distinct_counts` can query any date range.
    """
    sketches = daily_id_sketches(read_dataset(spark, data_dir, "order_records"))
    return estimate_distinct_counts(store(sketches, out_dir, "daily_id_sketches"))


def frequent_portfolios(
    spark: SparkSession, data_dir: str, percent: float = FREQUENT_PERCENT
) -> DataFrame:
    """List the portfolios that account for at least ``percent`` of all order records, including duplicates.

    These are the hot keys that cause data skew. Each task emits one partial count per portfolio, which
    is about as cheap as a sketch and makes ``row_estimate`` exact.
    """
    records = read_dataset(spark, data_dir, "order_records").filter(
        "Portfolio IS NOT NULL"
    )
    counts = records.groupBy("Portfolio").agg(F.count("*").alias("row_estimate"))
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("row_estimate")).scalar()
    )
    return with_total.filter(
        100 * F.col("row_estimate") >= percent * F.col("total_rows")
    )


def _read_sketch(count_name: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return expressions for the exact count and named quantiles of the KLL ``sketch`` column."""
    return [
        F.kll_sketch_get_n_double("sketch").alias(count_name),
        *(
            F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
            for name, q in quantiles.items()
        ),
    ]
