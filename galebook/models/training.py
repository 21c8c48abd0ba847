"""Shared training helpers for time-based splits and MLlib input preparation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Models train on data before this date and predict from this date onward.
DEFAULT_CUTOFF = date(2021, 11, 1)


def split_by_time(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows before ``cutoff`` and rows on or after it."""
    before_cutoff = F.to_date(time_col) < F.lit(cutoff)
    return df.filter(before_cutoff), df.filter(~before_cutoff)


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble an MLlib vector, imputing nulls with 0. Features must be scaled so that 0 is neutral."""
    return array_to_vector(
        F.array(
            *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
        )
    )


def with_prior(
    examples: DataFrame, feature_count: int, labels: Sequence[float]
) -> DataFrame:
    """Select ``features``, ``label`` and ``weight``, and append a zero-vector example for each of ``labels``.

    These synthetic examples have negligible weight compared with real data. If the training set is empty,
    they make the model fall back to a neutral prediction instead of failing.
    """
    prior_examples = examples.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), feature_count)).alias("features"),
        F.explode(F.lit(list(labels))).alias("label"),
        F.lit(1.0).alias("weight"),
    )
    return examples.select("features", "label", "weight").unionByName(prior_examples)
