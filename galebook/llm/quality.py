"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Training examples are hash-partitioned into shards of bounded size. Each shard runs FTRL-Proximal
(McMahan et al., 2013) over its examples, and the final model averages the shards' weights. Scoring is
one sparse dot product per text and needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.llm.arrays import (
    BLOCK_BYTES,
    GOLDEN_RATIO_64,
    RaggedArray,
    make_block_udf,
    find_nonzero_runs,
    mix64,
    concat_ranges,
    slice_by_size,
    span_hashes,
)
from galebook.llm.corpus import (
    WHITE_SPACE,
    read_documents,
    read_labels,
    checkpoint_and_clean_shuffle,
)
from galebook.llm.labelled import (
    score_report,
    sigmoid,
    sample_training_examples,
    clean_examples,
)

THRESHOLD = 0.3
BYTES_PER_SHARD = 16 << 20

_GAP, _LETTERS, _SYMBOLS = range(3)
_KIND_OF_BYTE = bytes(
    (
        _GAP
        if chr(byte) in WHITE_SPACE
        else _LETTERS if byte > 127 or chr(byte).isalnum() else _SYMBOLS
    )
    for byte in range(256)
)
# Value of the constant intercept feature, roughly the term frequency of a very common word.
_INTERCEPT = 0.05


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of up to ``order`` words, hashed to ``bits`` bits, with counts normalised by the text's word count.

    Alphanumeric runs and symbol runs both count as words, and case is preserved. An alphanumeric word
    that repeats one of the previous two is replaced by a repeat marker, so that repetition is detected
    even for words not seen in training.
    """

    order: int = 2
    bits: int = 20

    @property
    def size(self) -> int:
        """The number of weights. The last is the intercept."""
        return (1 << self.bits) + 1

    def of(self, texts: RaggedArray) -> RaggedArray:
        """Return the feature indices of the ``order`` n-grams ending at each word of each text."""
        char_classes = np.frombuffer(
            texts.values.tobytes().translate(_KIND_OF_BYTE), np.uint8
        )
        starts, lengths = find_nonzero_runs(RaggedArray(char_classes, texts.offsets))
        hashes = span_hashes(texts.values, starts.values, lengths)
        word_positions = concat_ranges(0, starts.lengths)

        def lag(values: np.ndarray, distance: int) -> np.ndarray:
            return np.roll(values, distance) * (word_positions >= distance)

        words = hashes.copy()
        for distance in (2, 1):
            words[
                (hashes == lag(hashes, distance))
                & (char_classes[starts.values] == _LETTERS)
            ] = distance
        ngrams = [mix64(words)]
        for distance in range(1, self.order):
            ngrams.append(mix64(ngrams[-1] * GOLDEN_RATIO_64 + lag(words, distance)))
        return RaggedArray(
            (np.stack(ngrams, axis=1) >> (64 - self.bits)).astype(np.int32),
            starts.offsets,
        )


@dataclass(frozen=True)
class FtrlParams:
    """FTRL-Proximal hyperparameters: the learning rate ``alpha / (beta + sqrt(n))`` and the L1 and L2 penalties."""

    alpha: float = 20.0
    beta: float = 0.02
    l1: float = 1e-4
    l2: float = 1e-4
    epochs: int = 3

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, int]], size: int
    ) -> np.ndarray:
        """Fit weights by online updates. Each example holds its distinct feature indices, their values and a label."""
        z, grad_sq_sum = np.zeros(size), np.zeros(size)
        for indices, values, label in examples * self.epochs:
            old_sq_sum = grad_sq_sum[indices]
            weights = self._weights(z[indices], old_sq_sum)
            gradient = (sigmoid(weights @ values) - label) * values
            grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
            z[indices] += (
                gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = z - z.clip(-self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per feature: 4 MB with the default features, regardless of corpus size."""

    features: NgramFeatures
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the predicted probability of label 1, using the full text without truncation.

        A text that is null or has no words is scored by the intercept alone. Identical texts get equal scores.
        """
        return make_block_udf(self._score_block, "double")(text)

    def _score_block(self, texts: RaggedArray) -> pa.Array:
        ngrams = self.features.of(texts)
        dot_products = ngrams.sums(
            self.weights[ngrams.values].sum(axis=1), np.float64
        ) / np.maximum(ngrams.lengths, 1)
        return pa.array(sigmoid(dot_products + _INTERCEPT * float(self.weights[-1])))


def train_quality_model(
    examples: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    learner: FtrlParams = FtrlParams(),
    bytes_per_shard: int = BYTES_PER_SHARD,
) -> QualityModel:
    """Train a model on the ``text`` and ``label`` of any number of examples, independent of input partitioning.

    Null texts are treated as empty, and duplicate rows count once. Other columns are ignored, as are rows
    whose label is not 0 or 1. With no examples, every score is 0.5.
    """
    distinct_examples = checkpoint_and_clean_shuffle(
        clean_examples(examples).distinct()
    )
    n_shards = math.ceil(
        (distinct_examples.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
        / bytes_per_shard
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        weights = learner.fit(
            _vectorize_examples(shard.sort_by("draw"), features), features.size
        )
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    sharded = distinct_examples.withColumn(
        "draw", F.xxhash64("text", "label")
    ).withColumn("shard", F.pmod("draw", F.lit(n_shards)))
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "feature long, weight double"
    )
    # Collects at most one row per feature. Sum as decimals so the result does not depend on row order.
    weight_sum = F.sum(F.col("weight").cast("decimal(18, 9)")).cast("double")
    feature_totals = (
        shard_weights.groupBy("feature").agg(weight_sum.alias("weight")).toArrow()
    )
    weights = np.zeros(features.size, np.float32)
    weights[feature_totals["feature"].to_numpy()] = (
        feature_totals["weight"].to_numpy() / n_shards
    )
    return QualityModel(features, weights)


def _vectorize_examples(
    table: pa.Table, features: NgramFeatures
) -> list[tuple[np.ndarray, np.ndarray, int]]:
    examples = []
    for block in slice_by_size(
        RaggedArray.from_arrow(table["text"]).lengths, BLOCK_BYTES
    ):
        for ngrams, label in zip(
            features.of(RaggedArray.from_arrow(table["text"][block])),
            table["label"][block].to_pylist(),
        ):
            indices, counts = np.unique(ngrams, return_counts=True)
            values = np.append(counts / max(len(ngrams), 1), _INTERCEPT).astype(
                np.float32
            )
            examples.append(
                (np.append(indices, np.int32(features.size - 1)), values, label)
            )
    return examples


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns."""
    scored = docs.select(
        F.struct("*").alias("row"), model.score(text_column).alias("score")
    )
    return scored.filter(F.col("score") >= threshold).select("row.*")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents outside the holdout set and score every document."""
    docs = read_documents(spark, data_dir)
    model = train_quality_model(
        sample_training_examples(docs, read_labels(spark, data_dir), "quality")
    )
    return score_report(docs, model.score("text"), THRESHOLD)
