"""Predict each site's outturn, with an 80% prediction interval, from its latest forecast and recent history.

The target is the *yield*, outturn divided by forecast. Yields are comparable across farm sizes,
so a single regression covers all sites, including those not seen during training.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import DAY, HOUR
from galebook.functions.parsing import finite
from galebook.models.registry import latest_version, save_version
from galebook.models.training import (
    DEFAULT_CUTOFF,
    feature_vector,
    split_by_time,
    with_prior,
)
from galebook.operators.frames import Frame, with_frame_aggregates, with_medians
from galebook.sources.feed import read_site_series
from galebook.workspace import checkpoint, output_folder

# Outturn is reported this long after its slot. Features exclude newer outturn to avoid data leakage.
REPORTING_DELAY = HOUR

# A forecast that exceeds all others for its time by this factor is most likely missing its decimal point.
DISTORTION_FACTOR = 4

# Yields outside this range are outages or spikes and do not reflect forecast quality.
NORMAL_YIELD_RANGE = (0.3, 2.0)

# Added to a forecast to get the scale of its error, because outturn is reported in whole MW.
NOISE_FLOOR_MW = 5.0
INTERVAL_QUANTILES = (0.1, 0.9)
DEFAULT_ERROR_QUANTILES = (-0.25, 0.25)


def outturn_features(series: DataFrame) -> DataFrame:
    """Build an outlier-corrected ``forecast`` and the model ``features`` for rows with a ``latest`` forecast."""
    earlier_aggs = {
        "earlier": (F.collect_list(finite("latest")), Frame.preceding(2 * HOUR))
    }
    forecasts = with_frame_aggregates(
        series.filter("latest IS NOT NULL"), "slot", earlier_aggs, keys=["site_id"]
    )
    baseline = F.greatest("earlier", finite("initial"))
    is_outlier = F.col("latest") > DISTORTION_FACTOR * (baseline + NOISE_FLOOR_MW)
    forecast = F.when(is_outlier, F.coalesce("earlier", "initial")).otherwise(
        finite("latest")
    )
    df = with_medians(forecasts, ["earlier"]).withColumn(
        "forecast", F.coalesce(forecast, F.lit(0.0))
    )
    df = df.withColumn("yield", F.try_divide("outturn", "forecast"))
    df = df.withColumn("normal", F.col("yield").between(*NORMAL_YIELD_RANGE))

    lookbacks = {"last": REPORTING_DELAY, "recent": 3 * HOUR, "usual": 2 * DAY}
    outage_aggs = {
        "was_down": (
            F.max(F.col("yield") < NORMAL_YIELD_RANGE[0]),
            Frame.lagged(REPORTING_DELAY),
        )
    }
    sums = {
        f"{name}_{column}": (
            F.when(F.col("normal"), F.col(column)),
            Frame(-span, -REPORTING_DELAY),
        )
        for name, span in lookbacks.items()
        for column in ("outturn", "forecast")
    }
    aggregated = with_frame_aggregates(
        df, "slot", outage_aggs, whole_sums=sums, keys=["site_id"], chunk=28 * DAY
    )
    features = feature_vector(_features()).alias("features")
    return aggregated.select(
        "site_id",
        "slot",
        "forecast",
        "outturn",
        "yield",
        "normal",
        "was_down",
        features,
    )


def _features() -> list[Column]:
    last, recent, usual = (
        F.try_divide(f"{name}_outturn", f"{name}_forecast")
        for name in ("last", "recent", "usual")
    )
    hour_angle = (F.hour("slot") + F.minute("slot") / 60) * (2 * math.pi / 24)
    return [
        usual - 1,
        usual.isNull(),
        recent - usual,
        last - recent,
        F.col("was_down"),
        F.sin(hour_angle),
        F.cos(hour_angle),
    ]


@dataclass(frozen=True)
class OutturnModel:
    """A yield regression and the scaled residual quantiles that define its prediction interval."""

    regression: LinearRegressionModel
    low_error: float = 0.0
    high_error: float = 0.0

    @classmethod
    def fit(cls, df: DataFrame) -> OutturnModel:
        """Train on :func:`outturn_features` output, using outages only if the site was also down an hour earlier."""
        is_predictable = F.col("normal") | (
            F.col("was_down") & (F.col("yield") < NORMAL_YIELD_RANGE[0])
        )
        examples = df.filter(is_predictable).selectExpr(
            "*", "greatest(yield, 0) AS label", "sqrt(forecast) AS weight"
        )
        estimator = LinearRegression(weightCol="weight", regParam=1e-4, solver="normal")
        regression = estimator.fit(with_prior(examples, len(_features()), labels=[1.0]))
        error = (F.col("outturn") - F.col("predicted_mw")) / (
            F.col("forecast") + NOISE_FLOOR_MW
        )
        (quantiles,) = (
            cls(regression)
            .predict(df)
            .agg(F.percentile_approx(error, INTERVAL_QUANTILES))
            .first()
        )
        return cls(regression, *(quantiles or DEFAULT_ERROR_QUANTILES))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add non-negative ``predicted_mw``, ``low_mw`` and ``high_mw`` to :func:`outturn_features` output."""
        expected = F.col("prediction") * F.col("forecast")
        errors = {
            "predicted_mw": 0.0,
            "low_mw": self.low_error,
            "high_mw": self.high_error,
        }
        return self.regression.transform(df).withColumns(
            {
                name: F.greatest(
                    expected + error * (F.col("forecast") + NOISE_FLOOR_MW), F.lit(0.0)
                )
                for name, error in errors.items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        with save_version(
            spark, path, {"low_error": self.low_error, "high_error": self.high_error}
        ) as version_dir:
            self.regression.save(f"{version_dir}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutturnModel:
        """Load the latest model version under ``path``."""
        version_dir, errors = latest_version(spark, path)
        return cls(LinearRegressionModel.load(f"{version_dir}/regression"), **errors)


def outturn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on slots before ``cutoff`` and predict each site's outturn from ``cutoff`` onward.

    The model is saved as ``outturn_model`` and reloaded to score every slot that has a latest
    forecast. Outturn from the last hour is excluded because it would not have been reported yet.
    """
    return _train_and_predict(spark, data_dir, out_dir, cutoff).select(
        "site_id", "slot", "predicted_mw"
    )


def outturn_interval_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return an 80% prediction interval for outturn per site and slot from ``cutoff`` onward.

    The lower bound is a conservative estimate of what a site can commit to. The model is the same as in
    :func:`outturn_model`, and the interval is derived from its residuals before the cutoff.
    """
    return _train_and_predict(spark, data_dir, out_dir, cutoff).select(
        "site_id", "slot", "low_mw", "high_mw"
    )


def _train_and_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None, cutoff: date
) -> DataFrame:
    features_df = checkpoint(
        outturn_features(
            read_site_series(spark, data_dir, "initial", "latest", "outturn")
        )
    )
    train_df, scoring_df = split_by_time(features_df, "slot", cutoff)
    path = f"{output_folder(spark, out_dir)}/outturn_model"
    OutturnModel.fit(train_df).save(spark, path)
    return OutturnModel.load(spark, path).predict(scoring_df)
