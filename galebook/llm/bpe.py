"""Byte-level BPE encoding and decoding as column functions, without a shuffle.

Token ids are packed into one binary value per text, four little-endian bytes each. Training data loaders
memory-map this layout, and Spark can slice and hash it without unpacking individual ids.
"""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.llm.arrays import RaggedArray, make_block_udf
from galebook.llm.corpus import read_documents
from galebook.llm.pair_index import MergeTable, PairIndex
from galebook.llm.pretokenize import PreTokenizer

TOKEN_ID = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Larger blocks have fewer distinct pre-tokens per byte, and merges run only once per distinct pre-token.
ENCODING_BLOCK_BYTES = 8 << 20
DECODING_BLOCK_BYTES = 2 << 20

# Printable bytes, which map to themselves in a vocabulary file. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


class BytePairCodec:
    """Byte-level BPE codec that loads a ``tokenizer.json`` file and matches the tokenizers library's output.

    ``path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. Only the driver reads the file; the
    lookup tables are serialised with the tasks. Truncation and padding settings are ignored. Special
    tokens are never added, but are recognised when they appear in the text. Any other tokenizer type
    raises ``ValueError``.
    """

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
            ).read_bytes()
        )
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]

        self._special = {
            token["content"].encode(): token["id"]
            for token in spec.get("added_tokens", [])
        }
        self._splitter = PreTokenizer(self._special)
        self._byte_ids = np.array(
            [vocabulary[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in self._special.items()}
        # The last entry is an empty sentinel for all out-of-range ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as packed ids. Null or empty text yields no ids; invalid UTF-8 becomes U+FFFD."""
        return make_block_udf(self.encode_block, "binary", ENCODING_BLOCK_BYTES)(
            F.make_valid_utf8(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed ids. Null yields empty text, unknown ids are skipped, and partial characters become U+FFFD."""
        return make_block_udf(self.decode_block, "string", DECODING_BLOCK_BYTES)(ids)

    def encode_block(self, texts: RaggedArray) -> pa.Array:
        """Encode one block of texts, applying merges once per distinct pre-token."""
        boundaries = self._splitter.borders(texts)
        pretokens = RaggedArray(texts.values, boundaries).to_arrow().dictionary_encode()
        ids = RaggedArray.from_arrow(
            self._encode_pieces(pretokens.dictionary).take(pretokens.indices)
        )
        return RaggedArray(
            ids.values, ids.offsets[boundaries.searchsorted(texts.offsets)]
        ).to_arrow()

    def decode_block(self, packed: RaggedArray) -> pa.Array:
        """Decode one block of packed ids."""
        if (packed.offsets % TOKEN_ID.itemsize).any():
            raise ValueError(f"Packed token ids take {TOKEN_ID.itemsize} bytes each")
        ids = np.minimum(packed.values.view(TOKEN_ID), len(self._spellings) - 1)
        token_bytes = RaggedArray.from_arrow(self._spellings.take(ids))
        texts = RaggedArray(
            token_bytes.values, token_bytes.offsets[packed.offsets // TOKEN_ID.itemsize]
        )
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _encode_pieces(self, pretokens: pa.Array) -> pa.Array:
        raw_bytes = RaggedArray.from_arrow(pretokens)
        merged = PairIndex(
            RaggedArray(self._byte_ids[raw_bytes.values], raw_bytes.offsets),
            self._merges,
        ).merge_all()
        ids = RaggedArray(merged.values.astype(TOKEN_ID), merged.offsets).to_arrow()
        for token, token_id in self._special.items():
            ids = pc.if_else(
                pc.equal(pretokens, token),
                token_id.to_bytes(TOKEN_ID.itemsize, "little"),
                ids,
            )
        return ids


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        or any(
            token.get(option)
            for token in spec.get("added_tokens", [])
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
    ):
        raise ValueError(
            "Only byte-level BPE with the usual split pattern and no normaliser is supported"
        )


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return (F.octet_length(ids) / TOKEN_ID.itemsize).cast("long")


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed ids to an array of longs. Null yields an empty array."""

    def unpack(packed: RaggedArray) -> pa.Array:
        token_ids = packed.values.view(TOKEN_ID).astype(np.int64)
        return pa.ListArray.from_arrays(packed.offsets // TOKEN_ID.itemsize, token_ids)

    return make_block_udf(unpack, "array<long>")(ids)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path)
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )
