"""Compute an anomaly score for each order relative to its trading unit and product, for market monitoring.

Each feature is converted to a robust z-score using the median and robust standard deviation of the unit's
orders for that product. For units with few orders, both statistics shrink toward the product-wide values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.operators.joins import join_lookup
from galebook.schemas import BID_COLUMNS
from galebook.sources.orders import read_orders
from galebook.workspace import checkpoint

# asinh grows like a logarithm, so features are compared by ratio, but it also accepts zero and negatives.
FEATURE_EXPRESSIONS = {
    "price": "asinh(least(P1, P2, P3, P4))",
    "volume": "asinh(V1 + coalesce(V2, 0) + coalesce(V3, 0) + coalesce(V4, 0))",
    "lead_time": "asinh(bigint(delivery_start - entered_at) / 3600)",
    "duration": "asinh(bigint(delivery_end - delivery_start) / 3600)",
}

# Standard deviation floor per feature, so that a low-variance unit is not flagged for an ordinary change.
MIN_DEVIATION = {"price": 0.1, "volume": 0.2, "lead_time": 0.3, "duration": 0.8}

# The order count at which unit-level and product-level statistics have equal weight.
PRIOR_ORDERS = 20

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
QUANTILE_ACCURACY = 1000


def score_orders(orders: DataFrame) -> DataFrame:
    """Return each order's per-feature z-scores, combined ``score`` and most anomalous feature."""
    features_df = checkpoint(
        orders.selectExpr(
            "record_id",
            "Portfolio",
            "product",
            *(f"{sql} AS {name}" for name, sql in FEATURE_EXPRESSIONS.items()),
        )
    )
    with_stats = features_df
    for level, keys in (("unit", ["Portfolio", "product"]), ("market", ["product"])):
        with_stats = join_lookup(
            with_stats, _compute_robust_stats(features_df, keys, level), keys
        )

    z_scores = [
        _robust_z_score(name).alias(f"{name}_z") for name in FEATURE_EXPRESSIONS
    ]
    abs_z_scores = {name: F.abs(f"{name}_z") for name in FEATURE_EXPRESSIONS}
    score = F.sqrt(sum(F.zeroifnull(z * z) for z in abs_z_scores.values()))
    top_feature = F.coalesce(
        *(
            F.when(z == F.greatest(*abs_z_scores.values()), name)
            for name, z in abs_z_scores.items()
        )
    )
    scored = with_stats.select("record_id", "Portfolio", "product", *z_scores)
    return scored.withColumns({"score": score, "main_trait": top_feature})


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived order by its deviation from the baseline for its unit and product.

    The ``*_z`` columns are robust z-scores of price, volume, lead time and duration. ``score`` is their
    Euclidean norm and ``main_trait`` names the largest in magnitude, to help analysts prioritise.
    """
    time_cols = ("entered_at", "delivery_start", "delivery_end")
    return score_orders(
        read_orders(spark, data_dir, "Portfolio", "product", *time_cols, *BID_COLUMNS)
    )


def _compute_robust_stats(
    features_df: DataFrame, keys: Sequence[str], level: str
) -> DataFrame:
    """Compute each feature's count, median and robust standard deviation per group, using bounded-size sketches."""
    statistics = []
    for name in FEATURE_EXPRESSIONS:
        quartiles = F.percentile_approx(name, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
        statistics += [
            F.count(name).alias(f"{level}_{name}_count"),
            quartiles[1].alias(f"{level}_{name}_centre"),
            ((quartiles[2] - quartiles[0]) / NORMAL_IQR).alias(
                f"{level}_{name}_spread"
            ),
        ]
    return features_df.groupBy(*keys).agg(*statistics)


def _robust_z_score(feature: str) -> Column:
    """Return a feature's robust z-score, using a weighted average of unit and product statistics."""
    order_count = F.col(f"unit_{feature}_count")
    unit_weight = order_count / (order_count + PRIOR_ORDERS)
    centre, spread = (
        unit_weight * F.zeroifnull(f"unit_{feature}_{stat}")
        + (1 - unit_weight) * F.col(f"market_{feature}_{stat}")
        for stat in ("centre", "spread")
    )
    return (F.col(feature) - centre) / F.greatest(spread, F.lit(MIN_DEVIATION[feature]))
