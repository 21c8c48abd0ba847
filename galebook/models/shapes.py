"""Cluster wind farm output shapes over the six blocks of a trading day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import trading_block, trading_day
from galebook.sinks.targets import store
from galebook.sources.feed import read_site_series
from galebook.workspace import checkpoint

BLOCKS = range(1, 7)
NUM_CLUSTERS = 4


def daily_shapes(series: DataFrame) -> DataFrame:
    """Compute each complete site-day's ``shape``: its six block means of outturn, normalised by their maximum."""
    block_means = F.array(
        *(F.expr(f"avg(outturn) FILTER (WHERE block = {block})") for block in BLOCKS)
    )
    site_days = (
        series.withColumn("block", trading_block("slot"))
        .groupBy("site_id", trading_day("slot").alias("trading_day"))
        .agg(block_means.alias("means"))
        .filter("array_compact(means) = means AND array_max(means) > 0")
    )
    return site_days.selectExpr(
        "site_id",
        "trading_day",
        "transform(means, mean -> mean / array_max(means)) AS shape",
    )


def with_clusters(shapes: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Cluster the shapes with k-means and add a 1-based ``cluster_id``."""
    shapes = checkpoint(shapes)
    if shapes.isEmpty():
        return shapes.withColumn("cluster_id", F.lit(1))
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    model = KMeans(k=num_clusters, maxIter=200, tol=1e-4, seed=1).fit(features_df)
    return model.transform(features_df).selectExpr(
        *shapes.columns, "prediction + 1 AS cluster_id"
    )


def cluster_daily_wind_shapes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group the sites' complete trading days into four clusters by output shape.

    Each day is normalised by its peak block, so that large and small farms are comparable. The mean shape
    of each cluster is written to ``mean_wind_shapes`` as a scenario for block bids.
    """
    clustered = with_clusters(
        daily_shapes(read_site_series(spark, data_dir, "outturn"))
    )
    means = (
        F.avg(F.element_at("shape", block)).alias(f"block_{block}") for block in BLOCKS
    )
    store(
        clustered.groupBy("cluster_id").agg(F.count("*").alias("day_count"), *means),
        out_dir,
        "mean_wind_shapes",
    )
    return clustered.drop("shape")
