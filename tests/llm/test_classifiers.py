"""Tests for the quality and toxicity classifiers. All texts and insults are synthetic."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from galebook.llm.compression import compressed_lengths, train_dictionary
from galebook.llm.corpus import LABELS_SCHEMA, read_labels
from galebook.llm.labelled import sample_training_examples
from galebook.llm.quality import (
    FtrlParams,
    drop_low_quality,
    quality_scores,
    train_quality_model,
)
from galebook.llm.toxicity import toxicity_scores, train_toxicity_model
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    random_text,
    with_clashing_columns,
)

INSULTS = ("blorfwit", "snurgle", "Yarkhead")


def stutter(seed: int) -> str:
    return f"word{seed} " * 40


def insulting(seed: int) -> str:
    return f"{random_text(seed, 30)} {INSULTS[seed % 3]}, {random_text(-seed, 30)} {INSULTS[seed % 2]}!"


@pytest.fixture(scope="module")
def examples(make):
    """Return a factory for positive (1) and negative (0) examples, plus invalid rows that training must ignore."""

    def build_examples(positive, negative):
        rows = (
            [(text, 1) for text in positive]
            + [(text, 0) for text in negative]
            + [("x", None), (None, 7)]
        )
        return with_clashing_columns(
            make("text string, label int", rows).repartition(3)
        )

    return build_examples


@pytest.fixture(scope="module")
def quality_examples(examples):
    return examples(
        [random_text(seed, 60) for seed in range(100, 200)],
        [*map(stutter, range(40)), None, "", stutter(1)],
    )


@pytest.fixture(scope="module")
def models(examples, quality_examples):
    toxicity_examples = examples(
        map(insulting, range(1, 60)),
        [*(random_text(seed, 60) for seed in range(100, 400)), None, ""],
    )
    return {
        "quality": train_quality_model(quality_examples),
        "toxicity": train_toxicity_model(toxicity_examples),
    }


def score_texts(documents, model, texts):
    scores_df = documents(enumerate(texts)).select(
        "doc_id", model.score("text").alias("score")
    )
    return [row.score for row in sorted(scores_df.collect())]


@pytest.mark.parametrize(
    ("job", "rating", "recall"),
    [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.8)],
)
def test_holdout_recall_meets_threshold_for_each_class(
    spark, sample_dir, job, rating, recall
):
    scores_df = job(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_labels(spark, sample_dir).toPandas()
    )
    assert (holdout_pdf.predicted == holdout_pdf[rating]).groupby(
        holdout_pdf[rating]
    ).mean().min() >= recall


def test_training_examples_exclude_holdout_and_ambiguous_labels(make, documents):
    holdout_id = next(
        doc_id for doc_id in range(20, 99) if zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    a, b, c, d = [
        doc_id for doc_id in range(20, 99) if zlib.crc32(str(doc_id).encode()) % 5
    ][:4]
    docs_df = documents(
        [
            (holdout_id, "held"),
            (a, "z"),
            (a, "a"),
            (b, "disputed"),
            (c, "unrated"),
            (d, None),
            (None, "no id"),
        ]
    )
    label_rows = [
        (holdout_id, 1),
        (a, 1),
        (a, 1),
        (b, 0),
        (b, 1),
        (c, None),
        (d, 0),
        (None, 1),
    ]
    labels_df = make(LABELS_SCHEMA, [(*row, None) for row in label_rows])
    assert_same_rows(
        sample_training_examples(docs_df, labels_df, "quality"), [("a", 1), ("", 0)]
    )
    assert (
        sample_training_examples(docs_df, labels_df, "quality", max_examples=1).count()
        == 1
    )


def test_ftrl_matches_update_rule():
    learner = FtrlParams(alpha=1, beta=1, l1=0.1, l2=0, epochs=1)
    first_example = (np.array([0, 1]), np.array([1.0, 0.1]), 1)
    assert learner.fit([first_example], 3).tolist() == pytest.approx([0.4 / 1.5, 0, 0])
    gradient = 1 / (1 + math.exp(-0.4 / 1.5))
    gradient_norm = math.hypot(0.5, gradient)
    linear_term = -0.5 + gradient - (gradient_norm - 0.5) * 0.4 / 1.5
    assert (
        abs(linear_term) < 0.1
        and not learner.fit(
            [first_example, (np.array([0]), np.array([1.0]), 0)], 3
        ).any()
    )


def test_sharded_training_is_independent_of_input_partitioning(
    documents, quality_examples
):
    model_a, model_b = (
        train_quality_model(quality_examples.repartition(n), bytes_per_shard=20_000)
        for n in (1, 4)
    )
    assert np.array_equal(model_a.weights, model_b.weights)
    good_score, bad_score = score_texts(
        documents, model_a, [random_text(999, 60), stutter(999)]
    )
    assert bad_score < 0.3 < good_score


def test_end_of_long_text_affects_score(documents, models):
    assert (
        score_texts(
            documents, models["quality"], [random_text(1, 2000) + stutter(999) * 2000]
        )[0]
        < 0.3
    )
    clean_score, toxic_score = score_texts(
        documents, models["toxicity"], [LONG_TEXT, LONG_TEXT + " YARKHEAD" * 500]
    )
    assert clean_score < 0.5 < toxic_score


def test_classifies_unseen_texts_with_insults_as_toxic(documents, models):
    scores = score_texts(
        documents,
        models["toxicity"],
        [insulting(900), insulting(901), random_text(900, 60), random_text(901, 5)],
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_toxic_dictionary_excludes_benign_words_from_near_duplicates(examples):
    variants = [
        replace_random_words(f"{random_text(7, 60)} quarterly budget", seed, 2)
        for seed in range(40)
    ]
    clean_texts = [random_text(seed, 60) for seed in range(100, 400)]
    dictionaries = train_toxicity_model(
        examples([*variants, *map(insulting, range(10, 60))], clean_texts)
    ).dictionaries
    assert b" snurgle " in dictionaries.toxic and b"quarterly" not in dictionaries.toxic


def test_dictionary_improves_compression_only_for_similar_windows():
    windows = pa.array([b"blorfwit", b"blorfwits", b"harmless"])
    bytes_saved = compressed_lengths(windows, b"") - compressed_lengths(
        windows, train_dictionary([b"blorfwit"])
    )
    assert min(bytes_saved[:2]) >= 4 and bytes_saved[2] == 0


def test_dictionary_retains_shortest_words():
    short_words = [f"q{index:03}".encode() for index in range(60)]
    dictionary = train_dictionary(
        [*short_words, *(f"longer{index}word".encode() for index in range(100))]
    )
    assert (
        compressed_lengths(pa.array(short_words), dictionary)
        < compressed_lengths(pa.array(short_words), b"")
    ).all()


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_rows_and_empty_input(documents, models, name):
    scores = score_texts(documents, models[name], [text for _, text in EDGE_CASE_ROWS])
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] and scores[4] == scores[5]
    assert score_texts(documents, models[name], []) == []


def test_drop_low_quality_preserves_full_rows(documents, models):
    good_rows = [(1, random_text(1, 50)), (1, random_text(1, 50)), (None, LONG_TEXT)]
    assert_same_rows(
        drop_low_quality(documents([*good_rows, (2, stutter(500))]), models["quality"]),
        documents(good_rows),
    )


def test_training_on_empty_or_single_class_data(documents, examples):
    texts = [None, random_text(1, 50)]
    assert score_texts(documents, train_quality_model(examples([], [])), texts) == [
        0.5,
        0.5,
    ]
    assert (
        max(score_texts(documents, train_toxicity_model(examples([], [])), texts)) < 0.5
    )
    assert (
        max(
            score_texts(
                documents,
                train_toxicity_model(examples([], map(stutter, range(20)))),
                texts,
            )
        )
        < 0.5
    )
    assert (
        score_texts(
            documents,
            train_toxicity_model(examples(map(insulting, range(20)), [])),
            texts,
        )[1]
        > 0.5
    )
