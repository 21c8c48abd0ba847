"""Tests for suffix-array deduplication against a brute-force reference. All texts are synthetic."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galebook.llm.corpus import read_documents
from galebook.llm.repeated_passages import (
    remove_repeated_passages,
    repeated_passage_report,
)
from galebook.llm.suffixes import longest_previous_factors
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    replace_random_words,
    nulls_last_key,
    random_text,
)

FLATTENED_COLUMNS = ("doc_id", "n_bytes", "removed.start", "removed.end", "kept")


def brute_force_passage_dedup(rows, length):
    seen_windows, result = set(), []
    for doc_id, doc_rows in itertools.groupby(
        sorted(rows, key=lambda row: nulls_last_key(row[0])), lambda row: row[0]
    ):
        doc_windows = set()
        for _, text in doc_rows:
            data = (text or "").encode()
            removed_mask = np.zeros(len(data), bool)
            for start in range(len(data) - length + 1):
                doc_windows.add(window := data[start : start + length])
                if window in seen_windows:
                    removed_mask[start : start + length] = True
            boundaries = np.flatnonzero(
                np.diff(removed_mask, prepend=False, append=False)
            ).tolist()
            retained_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
            result.append(
                (doc_id, len(data), boundaries[::2], boundaries[1::2], retained_bytes)
            )
        seen_windows |= doc_windows
    return result


@settings(max_examples=200)
@given(st.text("ab\0", min_size=6, max_size=40), st.integers(1, 6), st.integers(1, 5))
def test_longest_previous_factors_match_brute_force(text, depth, suffixes_per_position):
    data = text.encode()
    starts = np.arange(len(data) - depth + 1)
    positions = starts // suffixes_per_position
    expected = [
        max(
            (
                len(os.path.commonprefix([data[a : a + depth], data[b:]]))
                for b in starts[positions < position]
            ),
            default=0,
        )
        for a, position in zip(starts, positions)
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), starts, positions, depth
        ).tolist()
        == expected
    )


def test_keeps_first_occurrence_and_respects_document_boundaries(documents):
    rows = [
        (3, "..abcdef..abcd"),
        (1, "abcde abcde"),
        (2, "xcdefg"),
        (4, "dexc"),
        (5, "f..a"),
    ]
    expected = [
        (1, b"abcde abcde"),
        (2, b"xcdefg"),
        (3, b"...."),
        (4, b"dexc"),
        (5, b""),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(rows).coalesce(1), length=4).select(
            "doc_id", "kept"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("length", "crowded_anchor"), [(50, 10_000), (50, 2), (7, 3), (90, 20)]
)
def test_removes_repeated_passages_across_blocks(documents, length, crowded_anchor):
    rng = random.Random(length)
    passages = [random_text(seed, 30) for seed in range(4)] + ["ha " * 90, "a" * 300]
    rows = [
        (
            doc_id,
            random_text(doc_id, 9)
            + rng.choice(passages)[rng.randrange(60) :]
            + replace_random_words(passages[0], doc_id, 1),
        )
        for doc_id in rng.sample(range(100, 900), 150)
    ]
    deduplicated_df = remove_repeated_passages(
        documents(rows), length=length, crowded_anchor=crowded_anchor, block_bytes=4000
    )
    assert_same_rows(
        deduplicated_df.select(*FLATTENED_COLUMNS),
        brute_force_passage_dedup(rows, length),
    )


def test_edge_case_rows(documents):
    assert_same_rows(
        remove_repeated_passages(documents(EDGE_CASE_ROWS)).select(*FLATTENED_COLUMNS),
        brute_force_passage_dedup(EDGE_CASE_ROWS, 50),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_text(documents, rows):
    assert_same_rows(
        remove_repeated_passages(documents(rows)).select(*FLATTENED_COLUMNS),
        brute_force_passage_dedup(rows, 50),
    )


def test_report_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(starts),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, starts, _, retained_bytes in brute_force_passage_dedup(
            rows, 50
        )
    ]
    assert_same_rows(repeated_passage_report(spark, sample_dir), expected)
