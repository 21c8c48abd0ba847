"""Calibrate each site's latest forecast against its own outturn."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galebook.functions.calendar import MINUTE, WEEK, period_index
from galebook.models.huber import fit_huber_regression
from galebook.sources.feed import read_site_series
from galebook.workspace import checkpoint

# The weight of the previous smoothed bias in each row's update.
DECAY_FACTOR = 15 / 16
# After this many rows, an error's weight underflows a double.
MAX_LOOKBACK_ROWS = math.ceil(math.log(math.ulp(0.0), DECAY_FACTOR))

TRAINING_DAYS = 7
MIN_POINTS = 48
HUBER_THRESHOLD_MW = 5.0


def smoothed_bias(points: DataFrame) -> DataFrame:
    """Return each site's exponentially smoothed error, and the forecast corrected by the previous row's bias.

    The bias is a weighted sum of all earlier errors, so it is computed as a running sum within each week
    plus a carry-over from earlier weeks, each of which is aggregated to one summary row.
    """
    week_window = Window.partitionBy("site_id", "week").orderBy("slot")
    errors = points.withColumns(
        {"week": period_index("slot", WEEK), "error": F.expr("latest - outturn")}
    )
    numbered = errors.withColumn("row", F.row_number().over(week_window))
    # Weights are relative to the last possible row of a week, so they are at most 1 and cannot overflow.
    weighted = numbered.withColumn(
        "weight", F.pow(DECAY_FACTOR, WEEK // MINUTE - F.col("row"))
    )
    partial_bias = (
        (1 - DECAY_FACTOR)
        * F.sum(F.col("error") * F.col("weight")).over(week_window)
        / F.col("weight")
    )
    partial_sums = checkpoint(
        weighted.withColumn("own_part", partial_bias).drop("weight")
    )

    site_window = Window.partitionBy("site_id").orderBy("week")
    weekly_stats = (
        partial_sums.groupBy("site_id", "week")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS size",
                    "max_by(own_part, row) AS part",
                    "min_by(error, row) AS first",
                ),
            )
        )
        .withColumns(
            {
                "end": F.sum("size").over(site_window),
                "seed": F.first("first").over(site_window),
            }
        )
        .withColumn("start", F.col("end") - F.col("size"))
    )
    lookback_window = (
        Window.partitionBy("site_id")
        .orderBy("start")
        .rangeBetween(-MAX_LOOKBACK_ROWS - WEEK // MINUTE, -1)
    )
    carryover = F.aggregate(
        F.collect_list(F.struct("end", "part")).over(lookback_window),
        F.col("seed") * F.pow(DECAY_FACTOR, "start"),
        lambda acc, prior_week: acc
        + prior_week["part"] * F.pow(DECAY_FACTOR, F.col("start") - prior_week["end"]),
    )
    joined = partial_sums.join(
        weekly_stats.select("site_id", "week", "start", carryover.alias("inherited")),
        ["site_id", "week"],
    )
    smoothed = joined.withColumn(
        "bias", F.col("own_part") + F.col("inherited") * F.pow(DECAY_FACTOR, "row")
    )
    previous_bias = F.coalesce(
        F.lag("bias").over(week_window), F.when(F.col("start") > 0, F.col("inherited"))
    )
    return smoothed.select(
        "site_id",
        "slot",
        "bias",
        (F.col("latest") - previous_bias).alias("corrected_mw"),
    )


def smoothed_forecast_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each site's forecast error with an exponential moving average, which adapts to drift.

    Each slot with both a forecast and an outturn updates ``bias`` with a smoothing factor of 1/16.
    ``corrected_mw`` is the latest forecast minus the bias known before the slot.
    """
    return smoothed_bias(_read_points(spark, data_dir))


def robust_site_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear Huber regression of outturn on the latest forecast for each site.

    The loss is linear for residuals beyond 5 MW, which limits the influence of outages and bad readings.
    A site needs at least 48 points and two distinct forecast values.
    """
    points = _read_points(spark, data_dir)
    fits = fit_huber_regression(
        points,
        "site_id",
        "latest",
        "outturn",
        HUBER_THRESHOLD_MW,
        min_points=MIN_POINTS,
    )
    return fits.select("site_id", "point_count", "intercept", "slope", "mean_loss")


def walk_forward_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site and day, fit a least-squares correction on the previous week and evaluate it on that day.

    Comparing ``model_mae`` with ``raw_mae`` shows whether recalibration would have reduced the error. A day needs
    at least 48 training points and two distinct forecast values. The fit needs only means and centred moments,
    which are computed once per day and then merged for each training window.
    """
    columns = ("site_id", "to_date(slot) AS test_date", "latest AS x", "outturn AS y")
    points = checkpoint(_read_points(spark, data_dir).selectExpr(*columns))
    moments = (
        "count(*) AS n",
        "avg(x) AS mx",
        "avg(y) AS my",
        "regr_sxx(y, x) AS sxx",
        "regr_sxy(y, x) AS sxy",
    )
    daily_stats = points.groupBy("site_id", F.col("test_date").alias("day")).agg(
        *map(F.expr, moments), F.min("x").alias("least"), F.max("x").alias("greatest")
    )
    train_window = Window.partitionBy("site_id", "test_date")
    means = {
        f"mean_{axis}": F.sum(F.expr(f"n * m{axis}")).over(train_window)
        / F.sum("n").over(train_window)
        for axis in "xy"
    }
    total_sxy = "sum(sxy + n * (mx - mean_x) * (my - mean_y))"
    total_sxx = "sum(sxx + n * pow(mx - mean_x, 2))"
    fits = (
        daily_stats.withColumn(
            "test_date", F.expr(f"explode(sequence(day + 1, day + {TRAINING_DAYS}))")
        )
        .withColumns(means)
        .groupBy("site_id", "test_date", *means)
        .agg(
            F.sum("n").alias("train_count"),
            F.expr(f"try_divide({total_sxy}, {total_sxx}) AS slope"),
            F.expr("min(least) < max(greatest) AS varied"),
        )
        .filter(f"train_count >= {MIN_POINTS} AND varied")
        .selectExpr(
            "site_id",
            "test_date",
            "train_count",
            "slope",
            "mean_y - slope * mean_x AS intercept",
        )
    )
    scores = (
        points.join(fits, ["site_id", "test_date"])
        .groupBy(*fits.columns)
        .agg(
            F.count("*").alias("test_count"),
            F.expr("avg(abs(y - intercept - slope * x)) AS model_mae"),
            F.expr("avg(abs(y - x)) AS raw_mae"),
        )
    )
    return scores.select(
        "site_id",
        "test_date",
        "train_count",
        "test_count",
        "slope",
        "intercept",
        "model_mae",
        "raw_mae",
    )


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_site_series(spark, data_dir, "latest", "outturn").dropna()
