"""Predict which bids the exchange will accept, per order and in MW per delivery time.

A bid is accepted if its price is below the clearing price, which depends on the product, the time of
day and the wind. The model is therefore a logistic regression on the log price, relative to the
product's baseline, and on those predictors.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import trading_block
from galebook.functions.parsing import finite
from galebook.models.registry import latest_version, save_version
from galebook.models.training import (
    DEFAULT_CUTOFF,
    feature_vector,
    split_by_time,
    with_prior,
)
from galebook.operators.joins import join_lookup
from galebook.plans.forecast_orders import forecast_by_slot, read_forecast
from galebook.schemas import BID_COLUMNS, BID_POINTS
from galebook.sources.orders import explode_bid_points, read_timed_orders, with_fills
from galebook.workspace import checkpoint, output_folder

PREDICTOR_COLUMNS = (
    "relative_price",
    "is_free",
    "relative_wind",
    "is_weekend",
    "block",
)

# Bids with equal predictors after rounding to these steps are aggregated into one weighted example. This
# bounds the number of rows in each training iteration, regardless of the number of orders.
PRICE_STEP = 0.02
WIND_STEP = 0.05


@dataclass(frozen=True)
class AcceptanceModel:
    """Bid acceptance classifier for rows with ``product``, ``delivery_start``, ``price`` and ``wind``."""

    regression: LogisticRegressionModel
    price_levels: DataFrame
    overall_levels: dict[str, float]

    @classmethod
    def fit(cls, bids: DataFrame) -> AcceptanceModel:
        """Fit the model on bids with a ``label`` (1 if accepted, otherwise 0) and a ``weight``."""
        price_levels, overall_levels = _compute_baselines(bids)
        grouped = _with_predictors(bids, price_levels, overall_levels).groupBy(
            *PREDICTOR_COLUMNS, "label"
        )
        weights = checkpoint(grouped.agg(F.sum("weight").alias("weight")))
        examples = weights.withColumn("features", feature_vector(_features()))
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-4, tol=1e-4, family="binomial"
        )
        regression = estimator.fit(
            with_prior(examples, len(_features()), labels=[0.0, 1.0])
        )
        return cls(regression, price_levels, overall_levels)

    def predict(self, bids: DataFrame) -> DataFrame:
        """Return the bids with their acceptance ``probability``."""
        predictors = _with_predictors(bids, self.price_levels, self.overall_levels)
        scored = self.regression.transform(
            predictors.withColumn("features", feature_vector(_features()))
        )
        return scored.select(
            *bids.columns, vector_to_array("probability")[1].alias("probability")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as the latest version under ``path``."""
        with save_version(spark, path, self.overall_levels) as version_dir:
            self.regression.save(f"{version_dir}/regression")
            self.price_levels.write.parquet(f"{version_dir}/price_levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AcceptanceModel:
        """Load the latest model version under ``path``."""
        version_dir, overall_levels = latest_version(spark, path)
        price_levels = spark.read.schema("product string, price_level double").parquet(
            f"{version_dir}/price_levels"
        )
        return cls(
            LogisticRegressionModel.load(f"{version_dir}/regression"),
            price_levels,
            overall_levels,
        )


def order_execution_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the execution probability of each order that starts on or after ``cutoff``.

    This tells a trader how likely a price is to be accepted. The model is trained on earlier orders and
    saved as ``order_execution_model``. The executed volume of later orders is withheld to prevent leakage.
    """
    orders = _read_orders_with_wind(spark, data_dir).withColumn(
        "price", F.least(*(price for price, _ in BID_POINTS))
    )
    train_df, test_df = split_by_time(orders, "delivery_start", cutoff)
    labelled = train_df.filter("volume IS NOT NULL").selectExpr(
        "*", "double(volume > 0) AS label", "1D AS weight"
    )
    model = _train_and_reload(
        labelled, f"{output_folder(spark, out_dir)}/order_execution_model"
    )
    return model.predict(test_df.drop("volume")).select("record_id", "probability")


def executed_volume_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the offered volume and predicted executed volume for each delivery start on or after ``cutoff``.

    The prediction is the sum of the bid points' volumes, weighted by fill probability. The model is
    trained on earlier orders and saved as ``executed_volume_model``.
    """
    # Keep the first point even if its offered volume is zero, so that every delivery time has a row.
    points = explode_bid_points(_read_orders_with_wind(spark, data_dir)).filter(
        "point = 1 OR offered_mw != 0"
    )
    train_df, test_df = split_by_time(points, "delivery_start", cutoff)
    # Each point yields a positive and a negative example, weighted by its filled and unfilled MW.
    outcomes = "stack(2, 1D, filled_mw, 0D, offered_mw - filled_mw) AS (label, weight)"
    labelled = with_fills(train_df).selectExpr("*", outcomes)
    model = _train_and_reload(
        labelled.filter("weight > 0"),
        f"{output_folder(spark, out_dir)}/executed_volume_model",
    )
    return (
        model.predict(test_df.drop("volume"))
        .groupBy("delivery_start")
        .agg(
            F.sum("offered_mw").alias("offered_mw"),
            F.expr("sum(offered_mw * probability) AS predicted_mw"),
        )
    )


def _train_and_reload(labelled: DataFrame, path: str) -> AcceptanceModel:
    AcceptanceModel.fit(labelled).save(labelled.sparkSession, path)
    return AcceptanceModel.load(labelled.sparkSession, path)


def _read_orders_with_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast = forecast_by_slot(read_forecast(spark, data_dir))
    wind = forecast.select("slot", finite("forecast_mean")).toDF(
        "delivery_start", "wind"
    )
    orders = read_timed_orders(spark, data_dir, "product", "volume", *BID_COLUMNS)
    return checkpoint(join_lookup(orders, wind, ["delivery_start"], "left"))


def _compute_baselines(bids: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Return the mean log price per product, and the mean log price and log wind across all bids."""
    log_means = (F.avg(F.ln(name)).alias(name) for name in ("price", "wind"))
    baselines = checkpoint(
        bids.rollup("product").agg(F.grouping("product").alias("overall"), *log_means)
    )
    overall = baselines.filter("overall = 1").select("price", "wind").fillna(
        0
    ).first() or Row(price=0.0, wind=0.0)
    return (
        baselines.filter("overall = 0").selectExpr("product", "price AS price_level"),
        overall.asDict(),
    )


def _with_predictors(
    bids: DataFrame, price_levels: DataFrame, overall_levels: dict[str, float]
) -> DataFrame:
    """Add the ``PREDICTOR_COLUMNS``, from which all regression features are derived."""
    relative_price = F.ln("price") - F.coalesce(
        "price_level", F.lit(overall_levels["price"])
    )
    # Bound this feature so that an outlier forecast cannot dominate the prediction.
    relative_wind = F.tanh(F.ln("wind") - overall_levels["wind"])
    return join_lookup(bids, price_levels, ["product"], "left").withColumns(
        {
            "relative_price": F.rint(relative_price / PRICE_STEP) * PRICE_STEP,
            "is_free": F.col("price") <= 0,
            "relative_wind": F.rint(relative_wind / WIND_STEP) * WIND_STEP,
            "is_weekend": F.weekday("delivery_start") >= 5,
            "block": trading_block("delivery_start"),
        }
    )


def _features() -> list[Column]:
    return [
        F.col("relative_price"),
        F.col("is_free"),
        F.col("is_free").isNull(),
        F.col("relative_wind"),
        F.pow("relative_wind", 2),
        F.col("is_weekend"),
        *(F.col("block") == block for block in range(2, 7)),
    ]
