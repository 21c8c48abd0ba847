"""Tests that sequence packing preserves every token with little padding. All texts and IDs are synthetic."""

from __future__ import annotations

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galebook.llm.bin_slack import find_min_slack_fill, plan_bin_packing
from galebook.llm.bpe import TOKEN_ID
from galebook.llm.corpus import read_documents
from galebook.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_tokens,
    packing_manifest,
)
from tests.compare import assert_same_rows
from tests.llm.samples import EDGE_CASE_ROWS

HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=5)


def pack_token_ids(ids) -> bytes:
    return np.array(ids, TOKEN_ID).tobytes()


def sequence_lengths(segments, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that IDs and offsets are contiguous and lengths fit ``capacity``."""
    end_offsets = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == end_offsets[segment.sequence_id] and segment.length > 0
        end_offsets[segment.sequence_id] += segment.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return [end_offsets[sequence_id] for sequence_id in range(len(end_offsets))]


@pytest.fixture
def tokens(make):
    """Return a factory for tokenized documents of the given lengths, where every token ID equals the ``doc_id``."""
    return lambda *sizes: make(
        "doc_id long, ids binary",
        [(n, pack_token_ids([n] * size)) for n, size in enumerate(sizes, 1)],
    )


@settings(max_examples=200)
@given(HISTOGRAMS, st.integers(0, 60))
def test_min_slack_fill_is_optimal(histogram, capacity):
    selected = find_min_slack_fill(histogram, capacity)
    candidates = itertools.product(
        *(range(0, length * count + 1, length) for length, count in histogram.items())
    )
    assert selected <= Counter(histogram)
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )


@settings(max_examples=200)
@given(HISTOGRAMS, st.integers(0, 30))
def test_plan_places_each_item_once_without_overlap(histogram, max_slack):
    items, occupied_positions = [], []
    for length, first_rank, count, position, per_group, stride in plan_bin_packing(
        histogram, 30, max_slack
    ):
        for index in range(count):
            start = position + index // per_group * stride + index % per_group * length
            items.append((length, first_rank + index))
            occupied_positions += range(start, start + length)
    assert sorted(items) == sorted(
        (length, rank) for length, count in histogram.items() for rank in range(count)
    )
    assert len(occupied_positions) == len(set(occupied_positions))


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            plan_bin_packing(
                {length: 10**9 // length for length in range(1, 1024)}, 1024, 16
            )
        )
        < 5000
    )


def test_finds_exact_packing_where_first_fit_needs_extra_sequence(tokens):
    segments = pack_tokens(
        tokens(5, 4, 3, 3, 3, 2), capacity=10, max_slack=10
    ).collect()
    assert (len(segments), sequence_lengths(segments, 10)) == (6, [10, 10])


@pytest.mark.parametrize(("max_slack", "lengths"), [(10, [6] * 205), (1, [10] * 123)])
def test_splits_remainders_only_when_slack_is_limited(tokens, max_slack, lengths):
    segments = pack_tokens(
        tokens(*[6] * 205).repartition(3), capacity=10, max_slack=max_slack
    ).collect()
    assert sequence_lengths(segments, 10) == lengths


def test_pads_sequences_unless_length_is_power_of_two(tokens):
    segments_df = pack_tokens(tokens(6, 5, 4), capacity=6, max_slack=6)
    sequences_df = assemble_sequences(segments_df, capacity=6, pad_id=9).select(
        "n_tokens", "ids"
    )
    assert_same_rows(
        sequences_df,
        [
            (6, pack_token_ids([1] * 6)),
            (5, pack_token_ids([2] * 5 + [9])),
            (4, pack_token_ids([3] * 4)),
        ],
    )


def test_packs_each_token_of_edge_case_rows_exactly_once(documents, codec, tokenizer):
    segments = pack_documents(
        documents(EDGE_CASE_ROWS), codec, capacity=64, max_slack=2
    ).collect()
    packed_counts = Counter(
        (segment.doc_id, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, TOKEN_ID).tolist(), segment.start
        )
    )
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert packed_counts == Counter(
        (doc_id, *token)
        for doc_id, token_ids in expected
        for token in enumerate(token_ids)
    )
    assert min(sequence_lengths(segments, 64)[:-1]) >= 62


def test_empty_input_and_documents_without_tokens(make, documents, codec):
    assert pack_documents(documents([]), codec).count() == 0
    assert (
        pack_tokens(make("doc_id long, ids binary", [(1, None), (2, b"")])).count() == 0
    )


def test_manifest_matches_reference_tokenizer_with_little_padding(
    spark, sample_dir, tokenizer
):
    tokens_by_doc = {
        row.doc_id: [*tokenizer.encode(row.text).ids, 0]
        for row in read_documents(spark, sample_dir).collect()
    }
    segments = packing_manifest(spark, sample_dir).collect()
    for segment in segments:
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.doc_tokens, segment.ids_crc32) == (
            len(token_ids),
            zlib.crc32(pack_token_ids(token_ids[segment.start :][: segment.length])),
        )
    lengths = sequence_lengths(segments, 1024)
    assert (
        sum(map(len, tokens_by_doc.values()))
        == sum(lengths)
        > 0.995 * 1024 * len(lengths)
    )
