"""Tests for Order MinHash fingerprints. All texts are synthetic."""

from __future__ import annotations

import random
import re
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from galebook.llm.fingerprints import (
    CHAR_SEPARATOR,
    fingerprint_similarity,
    order_min_hash,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS, replace_random_words, random_text

HASH_MASK = (1 << 63) - (1 << 31)


def chained_hash(*parts: bytes) -> int:
    """Return Spark's ``xxhash64`` of the given values as an unsigned integer."""
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed


def brute_force_fingerprint(text: str | None, slots: int) -> str:
    words = ["", *re.split(r"\s+", text or "", flags=re.ASCII), ""]
    kmers = [chained_hash(a.encode(), b.encode()) for a, b in zip(words, words[1:])]
    occurrences, hashes = Counter(), []
    for kmer in kmers:
        hashes.append(
            chained_hash(
                struct.pack("<Q", kmer & HASH_MASK),
                struct.pack("<i", occurrences[kmer & HASH_MASK]),
            )
        )
        occurrences[kmer & HASH_MASK] += 1
    fingerprint = ""
    for slot_start in range(0, 1 << 63, (1 << 63) // slots):
        min_indices = sorted(
            range(len(kmers)),
            key=lambda i: ((hashes[i] & HASH_MASK) - slot_start) % (1 << 63),
        )[:2]
        fingerprint += f"{chained_hash(*(struct.pack('<Q', kmers[i]) for i in sorted(min_indices))) >> 32:08x}"
    return fingerprint


@pytest.fixture
def near(make):
    """Return a function that computes the fingerprint similarity of each given text to ``original``."""

    def compute_similarities(original, *others, **hash_options):
        pairs_df = make(
            "number int, a string, b string",
            [(n, original, other) for n, other in enumerate(others)],
        )
        fingerprints_df = pairs_df.withColumns(
            {name: order_min_hash(name, slots=512, **hash_options) for name in "ab"}
        )
        return [
            row[0]
            for row in fingerprints_df.sort("number")
            .select(fingerprint_similarity("a", "b"))
            .collect()
        ]

    return compute_similarities


def test_edge_case_rows_match_brute_force(documents):
    fingerprints_df = documents(EDGE_CASE_ROWS).select(
        "doc_id", order_min_hash("text", slots=8).alias("fingerprint")
    )
    assert_same_rows(
        fingerprints_df,
        [(doc_id, brute_force_fingerprint(text, 8)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_similarity_decreases_with_edit_count(near):
    text = random_text(1, 600)
    similarities = near(
        text, *(replace_random_words(text, 1, edits) for edits in (0, 10, 60, 200, 600))
    )
    assert similarities == sorted(set(similarities), reverse=True) and (
        similarities[0],
        similarities[-1],
    ) == (1, 0)


def test_kmer_order_affects_similarity(near):
    words = [f"w{index}" for index in range(600)]
    shuffled_score, reversed_score = near(
        *map(" ".join, (words, random.Random(1).sample(words, 600), words[::-1])), k=1
    )
    assert shuffled_score == pytest.approx(0.5, abs=0.1) and reversed_score == 0


def test_repetition_count_affects_similarity(near):
    passage = f"{random_text(3, 200)} "
    assert near(passage * 8, passage * 4) == [pytest.approx(0.25, abs=0.1)]


def test_character_kmers_handle_text_without_whitespace(near):
    text = random_text(2, 300).replace(" ", "")
    assert (
        near(text, f"{text[:500]}東{text[500:]}", separator=CHAR_SEPARATOR, k=6)[0]
        > 0.9
    )


def test_empty_input_udf_free_plan_and_null_fingerprints(spark, documents):
    fingerprints_df = documents([]).select(order_min_hash("text"))
    assert fingerprints_df.count() == 0 and "Python" not in get_physical_plan(
        fingerprints_df
    )
    assert (
        spark.range(1)
        .select(fingerprint_similarity(F.lit("0" * 8), F.lit(None).cast("string")))
        .first()[0]
        is None
    )
