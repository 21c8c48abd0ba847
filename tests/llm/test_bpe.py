"""Tests that byte-level BPE encoding and decoding match the tokenizers library. All texts are synthetic."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from galebook.llm.arrays import RaggedArray
from galebook.llm.bpe import TOKEN_ID, BytePairCodec, token_round_trip, unpack_ids
from galebook.llm.corpus import read_documents
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_ROWS

FRAGMENTS = [*" \n\t\r\x1c\x85\u00a0\u2003\u3000'aA1²!é東😀\u0301"]
FRAGMENTS += ["  ", "'s", "'re", "'ll", "'S", "e", "<|endoftext|>", "<|"]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID).tobytes()


@settings(max_examples=150)
@given(st.lists(TRICKY_TEXT | st.text(max_size=20), max_size=30))
def test_encode_block_matches_reference_tokenizer(codec, tokenizer, texts):
    encoded = codec.encode_block(RaggedArray.from_arrow(pa.array(texts, pa.string())))
    assert encoded.to_pylist() == [
        pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert codec.decode_block(RaggedArray.from_arrow(encoded)).to_pylist() == texts


def test_repeated_symbols_merge_left_to_right(codec, tokenizer):
    texts = [
        symbol * count
        for symbol in ("a", "=", " ", "ab", "0", "é")
        for count in (*range(1, 40), 5001)
    ]
    encoded = codec.encode_block(RaggedArray.from_arrow(pa.array(texts)))
    assert encoded.to_pylist() == [
        pack_token_ids(tokenizer.encode(text).ids) for text in texts
    ]


@settings(max_examples=100)
@given(st.lists(st.integers(94, 260) | st.integers(0, 50_300), max_size=20))
def test_decode_block_matches_reference_tokenizer(codec, tokenizer, ids):
    decoded = codec.decode_block(
        RaggedArray.from_arrow(pa.array([pack_token_ids(ids)]))
    )
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(documents, codec, tokenizer):
    encoded_df = documents(EDGE_CASE_ROWS).withColumn("ids", codec.encode("text"))
    expected = [
        (doc_id, text or "", tokenizer.encode(text or "").ids)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        encoded_df.select(
            "doc_id", codec.decode("ids").alias("text"), unpack_ids("ids")
        ),
        expected,
    )


def test_invalid_utf8_becomes_replacement_character(spark, codec):
    assert (
        spark.range(1)
        .select(codec.decode(codec.encode(F.lit(b"a\xffb").cast("string"))))
        .first()[0]
        == "a\ufffdb"
    )


def test_empty_input(documents, codec):
    assert documents([]).select(codec.decode(codec.encode("text"))).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_report_encodes_once_without_shuffle(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in (
        read_documents(spark, sample_dir).select("doc_id", "text").collect()
    ):
        ids = tokenizer.encode(text).ids
        digests = [
            hashlib.sha256(payload).hexdigest()
            for payload in (pack_token_ids(ids), text.encode())
        ]
        expected.append((doc_id, len(ids), *digests))
    report_df = token_round_trip(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("ArrowEvalPython") == 2
    )
    assert_same_rows(report_df, expected)
