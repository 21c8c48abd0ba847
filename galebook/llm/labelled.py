"""Shared classifier helpers: a 20% holdout split, bounded training samples and score reports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galebook.llm.corpus import select_id_and_text

MAX_EXAMPLES = 20_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the holdout set: 20% of ids, selected by CRC-32, plus all null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` labelled documents outside the holdout set.

    Sampling by a hash of ``doc_id`` is deterministic, and the limit keeps the sample small enough to
    broadcast. Labels other than 0 and 1 are ignored, as are documents with conflicting labels.
    Duplicate ids in ``docs`` count once, using the text that sorts first in byte order.
    """
    train_labels = labels.filter(F.col(label_column).isin(0, 1) & ~held_out())
    label_ranges = train_labels.groupBy("doc_id").agg(
        F.min(label_column).alias("label"), F.max(label_column).alias("most")
    )
    sampled_labels = (
        label_ranges.filter("label = most")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = select_id_and_text(docs, "doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return (
        examples.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )


def clean_examples(examples: DataFrame) -> DataFrame:
    """Return a non-null ``text`` and an integer ``label`` for the rows labelled 0 or 1."""
    labelled = examples.filter(F.col("label").cast("int").isin(0, 1))
    return labelled.selectExpr("coalesce(text, '') AS text", "int(label) AS label")


def score_report(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return each document's holdout flag, ``score`` and prediction (1 if the score is at least ``threshold``)."""
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -margin))
