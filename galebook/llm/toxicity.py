"""A toxicity classifier based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic (``ordinary``) text. Every window of
a document is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves. The
counts of windows that reach each gain threshold are the features of a logistic regression, which is
calibrated on examples held out from dictionary training.

A toxic document is mostly non-toxic prose, so dictionaries trained on whole documents differ only by noise.
A window is therefore a single word. The toxic dictionary is trained on windows whose stems are associated
with toxic documents, and the non-toxic one on hard negatives: similar windows from non-toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.llm.arrays import (
    BLOCK_BYTES,
    RaggedArray,
    make_block_udf,
    find_nonzero_runs,
    lengths_to_offsets,
    run_boundaries,
    slice_by_size,
)
from galebook.llm.compression import compressed_lengths, train_dictionary
from galebook.llm.corpus import (
    read_documents,
    read_labels,
    checkpoint_and_clean_shuffle,
)
from galebook.llm.labelled import (
    MAX_EXAMPLES,
    score_report,
    sigmoid,
    sample_training_examples,
    clean_examples,
)
from galebook.llm.near_dedup import drop_near_duplicates
from galebook.operators.joins import Lookup

THRESHOLD = 0.5
GAIN_THRESHOLDS = (1, 2, 3, 4)
MAX_TRAINING_WINDOWS = 100_000

_CALIBRATION_SHARE = 4
_VARIANT_SIMILARITY = 0.5
_STEM_BYTES = (4, 5, 6, 7, 8)
# A toxic stem must exceed both this toxic to non-toxic frequency ratio and this log-likelihood ratio.
_MIN_ODDS = 8
_MIN_EVIDENCE = 10
_L2_PENALTY = 0.1
_NEWTON_STEPS = 30
# Only distinct windows are compressed, and larger blocks have fewer of them per byte.
_SCORING_BLOCK_BYTES = 8 << 20
_IS_WINDOW_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for the toxic and non-toxic classes."""

    toxic: bytes
    ordinary: bytes

    def gains(self, texts: RaggedArray) -> RaggedArray:
        """Return the bytes the toxic dictionary saves over the non-toxic one, for each window of each text."""
        vocabulary, window_ids = _extract_windows(texts)
        gains = compressed_lengths(vocabulary, self.ordinary) - compressed_lengths(
            vocabulary, self.toxic
        )
        return RaggedArray(gains[window_ids.values], window_ids.offsets)

    def evidence(self, texts: RaggedArray) -> np.ndarray:
        """Return each text's features: an intercept term and log1p window counts, in total and per gain threshold."""
        gains = self.gains(texts)
        counts = [
            gains.lengths,
            *(gains.sums(gains.values >= threshold) for threshold in GAIN_THRESHOLDS),
        ]
        return np.column_stack([np.ones(len(texts)), *map(np.log1p, counts)])


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries and the calibrated weights of their features."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, using all windows of the text regardless of its length.

        Null texts and texts without words are scored on the intercept alone. Identical texts get identical scores.
        """
        return make_block_udf(self._score_block, "double", _SCORING_BLOCK_BYTES)(
            F.make_valid_utf8(text)
        )

    def _score_block(self, texts: RaggedArray) -> pa.Array:
        return pa.array(
            sigmoid((self.dictionaries.evidence(texts) * self.weights).sum(axis=1))
        )


def train_toxicity_model(
    examples: DataFrame,
    max_windows: int = MAX_TRAINING_WINDOWS,
    max_calibration_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``label``, using 75% of the examples for the dictionaries and 25% for calibration.

    Windows are counted in Spark. Each dictionary is then trained on the ``max_windows`` most frequent windows
    of its class, and calibration uses at most ``max_calibration_examples`` texts.

    Null texts are treated as empty. Other columns and rows not labelled 0 or 1 are ignored. Duplicate rows
    and near-duplicate toxic texts are dropped. Without toxic examples, every score is below 0.5.
    """
    texts = (
        clean_examples(examples)
        .withColumn("text", F.make_valid_utf8("text"))
        .distinct()
    )
    hashed = checkpoint_and_clean_shuffle(texts.withColumn("draw", F.xxhash64("text")))
    # Near-duplicates of one toxic text would make all of its harmless words look toxic.
    toxic = drop_near_duplicates(
        hashed.filter("label = 1"),
        id_column="draw",
        words=2,
        similarity=_VARIANT_SIMILARITY,
    )
    deduplicated = checkpoint_and_clean_shuffle(toxic).union(hashed.filter("label = 0"))
    is_calibration = F.col("draw") % _CALIBRATION_SHARE == 0
    dictionaries = _train_dictionaries(
        deduplicated.filter(~is_calibration), max_windows
    )

    features_udf = make_block_udf(
        lambda block: pa.array(list(dictionaries.evidence(block))), "array<double>"
    )
    features = deduplicated.filter(is_calibration).select(
        "draw", "label", features_udf("text").alias("evidence")
    )
    rows = features.orderBy("draw", "label").limit(max_calibration_examples).collect()
    return ToxicityModel(
        dictionaries,
        _calibrate([row.evidence for row in rows], [row.label for row in rows]),
    )


def _extract_windows(texts: RaggedArray) -> tuple[pa.Array, RaggedArray]:
    """Return a block's vocabulary of lowercased windows, and each text's windows as indexes into it."""
    word_mask = np.frombuffer(texts.values.tobytes().translate(_IS_WINDOW_BYTE), bool)
    starts, lengths = find_nonzero_runs(RaggedArray(word_mask, texts.offsets))
    cased = (
        RaggedArray(texts.values[word_mask], lengths_to_offsets(lengths))
        .to_arrow()
        .dictionary_encode()
    )
    lowercased = pc.utf8_lower(cased.dictionary.cast(pa.string())).dictionary_encode()
    return lowercased.dictionary.cast(pa.binary()), RaggedArray(
        lowercased.indices.take(cased.indices).to_numpy(), starts.offsets
    )


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each window's toxic and non-toxic document frequencies, per block."""
    for batch in batches:
        for block in slice_by_size(
            RaggedArray.from_arrow(batch["text"]).lengths, BLOCK_BYTES
        ):
            vocabulary, window_ids = _extract_windows(
                RaggedArray.from_arrow(batch["text"][block])
            )
            pairs = np.sort(
                np.repeat(np.arange(len(window_ids)), window_ids.lengths) << 32
                | window_ids.values
            )
            text_indices, vocab_indices = np.divmod(
                pairs[run_boundaries(pairs)[:-1]], 1 << 32
            )
            labels = batch["label"][block].to_numpy()[text_indices]
            toxic, non_toxic = (
                np.bincount(vocab_indices[labels == label], minlength=len(vocabulary))
                for label in (1, 0)
            )
            yield pa.record_batch(
                {"word": vocabulary, "toxic": toxic, "ordinary": non_toxic}
            )


def _train_dictionaries(
    examples: DataFrame, max_windows: int
) -> CompressionDictionaries:
    def train_on_top_windows(windows: DataFrame, count_column: str) -> bytes:
        top_windows = (
            windows.orderBy(F.desc(count_column), "word")
            .limit(max_windows)
            .select("word")
        )
        return train_dictionary(top_windows.toArrow()["word"].to_pylist())

    block_counts = examples.select("text", "label").mapInArrow(
        _count_windows, "word binary, toxic long, ordinary long"
    )
    counts = checkpoint_and_clean_shuffle(_sum_class_counts(block_counts, "word"))
    toxic_windows = checkpoint_and_clean_shuffle(_select_toxic_windows(counts))
    toxic_dictionary = train_on_top_windows(toxic_windows, "toxic")

    def resembles_toxic(block: RaggedArray) -> pa.Array:
        return pa.array(
            compressed_lengths(block.to_arrow(), toxic_dictionary)
            < compressed_lengths(block.to_arrow(), b"")
        )

    non_toxic_windows = counts.filter("ordinary > 0").join(
        toxic_windows, "word", "left_anti"
    )
    hard_negatives = non_toxic_windows.filter(
        make_block_udf(resembles_toxic, "boolean")("word")
    )
    return CompressionDictionaries(
        toxic_dictionary, train_on_top_windows(hard_negatives, "ordinary")
    )


def _sum_class_counts(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )


def _select_toxic_windows(counts: DataFrame) -> DataFrame:
    """Select windows that are overrepresented in toxic texts and have a stem that is significantly so."""
    toxic_total, non_toxic_total = (
        total or 1 for total in _sum_class_counts(counts).first()
    )
    toxic_share = toxic_total / (toxic_total + non_toxic_total)
    is_overrepresented = (
        F.col("toxic") * (1 - toxic_share) > F.col("ordinary") * toxic_share * _MIN_ODDS
    )

    def log_likelihood_term(column: str, expected_share: float) -> Column:
        return F.coalesce(
            F.col(column)
            * F.log(F.col(column) / F.expr("toxic + ordinary") / expected_share),
            F.lit(0.0),
        )

    padded_word = F.concat("word", F.lit(b" "))
    stems = F.array_distinct(
        F.array(
            padded_word, *(F.substring(padded_word, 1, size) for size in _STEM_BYTES)
        )
    )
    stemmed = counts.withColumn("stem", F.explode(stems))
    is_significant = (
        log_likelihood_term("toxic", toxic_share)
        + log_likelihood_term("ordinary", 1 - toxic_share)
        > _MIN_EVIDENCE
    )
    toxic_stems = Lookup(
        _sum_class_counts(stemmed, "stem")
        .filter(is_overrepresented & is_significant)
        .select("stem"),
        ["stem"],
    )
    return (
        toxic_stems.join(stemmed.filter(is_overrepresented), "left_semi")
        .select("word", "toxic")
        .distinct()
    )


def _calibrate(features: list[list[float]], labels: list[int]) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method, adding the empty text as a negative example."""
    empty_features = CompressionDictionaries(b"", b"").evidence(
        RaggedArray.from_arrow(pa.array([""]))
    )[0]
    inputs = np.array([empty_features, *features])
    targets = np.array([0, *labels])
    weights = np.zeros(len(empty_features))
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + _L2_PENALTY * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probabilities - targets) + _L2_PENALTY * weights
        )
    return weights


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a model trained on the labelled documents outside the holdout set."""
    docs = read_documents(spark, data_dir)
    model = train_toxicity_model(
        sample_training_examples(docs, read_labels(spark, data_dir), "toxic")
    )
    return score_report(docs, model.score("text"), THRESHOLD)
