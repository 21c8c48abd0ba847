"""Order book reports: supply curves, prices, commitments, market shares, text search and linked orders."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galebook.functions.calendar import week_start
from galebook.functions.values import pushdown_barrier
from galebook.operators.components import connected_components
from galebook.operators.groups import split_skewed_groups
from galebook.operators.joins import join_lookup
from galebook.operators.series import ChunkedSeries
from galebook.schemas import BID_COLUMNS
from galebook.sources.datasets import read_dataset
from galebook.sources.orders import explode_bid_points, read_timed_orders, with_fills
from galebook.workspace import checkpoint

AUCTION_KEY = ("product", "delivery_start")
TOP_MEMBERS = 5
SEARCH_WORDS = ("storm", "curtailment")
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def merit_order_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supply curve per product and delivery start, which gives the cost of any level of demand.

    Returns one row per distinct bid price, with the volume offered at that price and
    ``cumulative_mw``, the volume offered at or below it.
    """
    points = (
        explode_bid_points(read_timed_orders(spark, data_dir, "product", *BID_COLUMNS))
        .filter("price IS NOT NULL AND offered_mw > 0")
        .select(*AUCTION_KEY, "price", "offered_mw")
    )
    non_skewed, skewed = split_skewed_groups(points, AUCTION_KEY)
    return _build_unchunked_curves(non_skewed).unionByName(
        _build_chunked_curves(skewed)
    )


def _build_unchunked_curves(points: DataFrame) -> DataFrame:
    """Build curves for auctions that fit in one task. Per-price and running totals share one shuffle and sort."""
    by_price = Window.partitionBy(*AUCTION_KEY).orderBy("price")
    same_price = by_price.rangeBetween(Window.currentRow, Window.currentRow)
    # Add zero to normalize a price of -0.0 to 0.0.
    totals = points.withColumn("price", F.col("price") + 0.0).select(
        *AUCTION_KEY,
        "price",
        F.count("*").over(same_price).alias("point_count"),
        F.sum("offered_mw").over(same_price).alias("offered_mw"),
        F.sum("offered_mw").over(by_price).alias("cumulative_mw"),
        F.lag("price").over(by_price).alias("price_before"),
    )
    return totals.filter("price IS DISTINCT FROM price_before").drop("price_before")


def _build_chunked_curves(points: DataFrame) -> DataFrame:
    """Build curves for auctions of any size across multiple tasks, pre-aggregating by price before the shuffle."""
    price_levels = points.groupBy(*AUCTION_KEY, "price").agg(
        F.count("*").alias("point_count"), F.sum("offered_mw").alias("offered_mw")
    )
    curves = ChunkedSeries.by_rank(
        price_levels, ["delivery_start", "product"], ["price"]
    ).scan(sums=["offered_mw"])
    return curves.select(
        *price_levels.columns, F.col("running_offered_mw").alias("cumulative_mw")
    )


def marginal_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounds on each auction's clearing price from bid fills, since the export omits it.

    The clearing price is at least ``marginal_price``, the highest price of a fully or partially filled bid
    point, and usually below ``next_price``, the lowest price of an unfilled one. ``bid_value`` is the
    hourly cost of the filled MW at their bid prices.
    """
    orders = read_timed_orders(spark, data_dir, "product", "volume", *BID_COLUMNS)
    price, filled = F.col("price"), F.col("filled_mw")
    return (
        with_fills(explode_bid_points(orders))
        .filter(price.isNotNull())
        .groupBy(*AUCTION_KEY)
        .agg(
            F.sum("offered_mw").alias("offered_mw"),
            F.sum(filled).alias("filled_mw"),
            F.sum(filled * price).alias("bid_value"),
            F.max(F.when(filled > 0, price)).alias("marginal_price"),
            F.min(F.when(filled == 0, price)).alias("next_price"),
        )
    )


def peak_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trading unit's peak concurrent committed power across products and when it first occurred.

    Overlapping orders can exceed a unit's capacity even if no single order does. A running sum over
    start and end events finds the overlaps without a self-join. Volumes of 1e22 MW or more cannot be
    summed exactly, so those orders are excluded and counted in ``oversized_orders``.
    """
    is_sold = "volume > 0 AND delivery_end > delivery_start"
    orders = read_timed_orders(
        spark, data_dir, "Portfolio", "delivery_end", "volume", where=is_sold
    )
    # Use decimals so start and end deltas cancel exactly, with no residual floating-point error.
    deltas = (
        orders.withColumn("mw", F.col("volume").try_cast("decimal(28, 6)"))
        .selectExpr(
            "Portfolio",
            "stack(2, delivery_start, mw, 1, delivery_end, -mw, -1) AS (at, mw, step)",
        )
        .groupBy("Portfolio", "at")
        .agg(
            F.sum("mw").alias("mw"),
            F.expr("sum(if(mw IS NULL, 0, step)) AS orders"),
            F.expr("count_if(mw IS NULL AND step > 0) AS oversized"),
        )
    )
    running_totals = ChunkedSeries.by_rank(deltas, ["Portfolio"], ["at"]).scan(
        sums=["mw", "orders", "oversized"]
    )
    rank_window = Window.partitionBy("Portfolio").orderBy(F.desc("running_mw"), "at")
    return (
        running_totals.withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .selectExpr(
            "Portfolio",
            "at AS peak_at",
            "double(running_mw) AS peak_mw",
            "running_orders AS order_count",
            "total_oversized AS oversized_orders",
        )
    )


def top_members_by_week(
    spark: SparkSession, data_dir: str, top: int = TOP_MEMBERS
) -> DataFrame:
    """Rank the ``top`` members by executed volume per product and week to monitor market concentration.

    Names are trimmed and lowercased before grouping. ``share`` is relative to the volume of all members,
    and ties are broken by name in ascending order.
    """
    market = F.struct(
        "product", week_start("delivery_start").alias("week_start")
    ).alias("market")
    has_volume_and_member = "volume > 0 AND trim(MemberName) != ''"
    members = (
        read_timed_orders(
            spark,
            data_dir,
            "product",
            "MemberName",
            "volume",
            where=has_volume_and_member,
        )
        .groupBy(market, F.lower(F.trim("MemberName")).alias("member"))
        .agg(F.sum("volume").alias("volume_sum"))
    )
    totals = members.groupBy("market").agg(F.sum("volume_sum").alias("market_volume"))
    # Round so that floating-point summation order does not break ties. The rank limit applies before the shuffle.
    rank_window = Window.partitionBy("market").orderBy(
        F.round("volume_sum", 9).desc(), "member"
    )
    top_members = members.withColumn(
        "member_rank", F.row_number().over(rank_window)
    ).filter(F.col("member_rank") <= top)
    return top_members.join(totals, "market").selectExpr(
        "market.*",
        "member_rank",
        "member",
        "volume_sum",
        "volume_sum / market_volume AS share",
    )


def search_order_text(
    spark: SparkSession, data_dir: str, words: Sequence[str] = SEARCH_WORDS
) -> DataFrame:
    """Return the orders whose ``full_text`` contains all ``words``, with the match count as ``hits``.

    Only whole alphanumeric tokens match, ignoring ASCII case: ``storm`` matches ``pre-storm``
    but not ``storms``.
    """
    if not words or not all(word.isalnum() for word in words):
        raise ValueError("Give one or more search words, of letters and digits only")
    records = read_dataset(spark, data_dir, "order_records")
    for word in words:
        # A substring prefilter drops nearly all rows, so only the remainder needs tokenizing.
        records = records.filter(F.col("full_text").rlike(f"(?i){word}"))

    upper = string.ascii_uppercase
    lower = string.ascii_lowercase
    search_terms = F.lit(
        sorted({word.translate(str.maketrans(upper, lower)) for word in words})
    )
    tokens = F.regexp_extract_all(
        F.translate("full_text", upper, lower), F.lit(TOKEN_PATTERN), 0
    )
    matched_tokens = pushdown_barrier(
        F.filter(tokens, lambda token: F.array_contains(search_terms, token))
    )
    candidates = records.select("record_id", "OrderID", matched_tokens.alias("found"))
    matches = candidates.filter(F.size(F.array_except(search_terms, "found")) == 0)
    return matches.select(
        "record_id", "OrderID", F.size("found").alias("hits")
    ).distinct()


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders into connected components linked by shared trades.

    No trade spans multiple groups, so groups can be settled independently. ``group_id`` is the minimum
    ``OrderID`` in the group, and an order with no shared trades forms its own group.
    """
    records = read_dataset(spark, data_dir, "order_records").filter("OrderID != ''")
    order_trades = records.filter("TradeID != ''").select("OrderID", "TradeID")
    # Linking each order to the trade's minimum OrderID yields the same components as linking all pairs.
    trades = order_trades.groupBy("TradeID").agg(
        F.min("OrderID").alias("a"), F.max("OrderID").alias("last")
    )
    shared_trades = trades.filter("a != last").drop("last")
    edges = join_lookup(order_trades, shared_trades, ["TradeID"]).selectExpr(
        "a", "OrderID AS b"
    )

    components = checkpoint(
        connected_components(edges).withColumnRenamed("node", "OrderID")
    )
    groups = components.groupBy("component").agg(
        F.min("OrderID").alias("least"), F.count("*").alias("size")
    )
    linked_orders = join_lookup(components, groups, ["component"])
    return (
        records.select("OrderID")
        .distinct()
        .join(linked_orders, "OrderID", "left")
        .selectExpr(
            "OrderID",
            "coalesce(least, OrderID) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
