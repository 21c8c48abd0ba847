"""Checkpointed document blocks for operators that compare shingles or windows across the whole corpus.

One Spark row per shingle would make the shuffle many times larger than the text. Instead, each block
packs its items into arrays, partitioned by hash range into one row per bucket. Spark groups the rows
by bucket to co-locate equal items, then regroups the results by block. Each block emits a distinct item
only once, which limits skew: even a passage shared by a third of all documents reaches its bucket once
per block, not once per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galebook.llm.arrays import (
    BLOCK_BYTES,
    RaggedArray,
    limit_arrow_batches,
    run_boundaries,
    slice_by_size,
)
from galebook.llm.corpus import checkpoint_and_clean_shuffle

BLOCKS_PER_BUCKET = 3
# Per-document overhead added to the text size. This also bounds the size of a block of empty texts.
_BYTES_PER_DOCUMENT = 64
_STEPS_PER_DOUBLING = 8

Fields = Mapping[str, np.ndarray | RaggedArray]


@dataclass(frozen=True)
class Block:
    """A batch of document ``ids`` and UTF-8 ``texts``, with the result bytes of each earlier query in ``replies``."""

    ids: pa.Array
    texts: RaggedArray
    replies: list[np.ndarray]


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus with one row per block. The number of ``buckets`` scales with the corpus to keep their size stable."""

    rows: DataFrame
    buckets: int

    @classmethod
    def store(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> BlockedCorpus:
        """Checkpoint ``doc_id`` (integer) and ``text`` as compressed blocks. An oversized text gets its own block."""
        limit_arrow_batches(docs.sparkSession)
        texts_df = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("binary")
        )
        schema = "ids array<long>, offsets binary, data binary, size long"
        compressed_df = texts_df.mapInArrow(
            partial(_compress_blocks, block_bytes=block_bytes), schema
        )
        blocks_df = checkpoint_and_clean_shuffle(
            compressed_df.withColumn("block", F.monotonically_increasing_id())
        )
        size = blocks_df.agg(F.sum("size")).first()[0] or 1
        empty_replies = F.array().cast("array<binary>")
        return cls(
            blocks_df.withColumn("replies", empty_replies),
            math.ceil(size / (BLOCKS_PER_BUCKET * block_bytes)),
        )

    def map(
        self, func: Callable[[Block], Mapping[str, object]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting columns as a DataFrame."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(func(block)) for _, block in _decompress_blocks(batches)
            )

        return self.rows.mapInArrow(map_blocks, schema)

    def ask(
        self,
        question: Callable[[Block], tuple[np.ndarray, Fields]],
        dtypes: Mapping[str, DTypeLike],
        reducer: Callable[..., np.ndarray],
    ) -> BlockedCorpus:
        """Run a corpus-wide query: shuffle items by hash and append one result per item to each block's replies.

        ``question`` maps a block to its items, as ascending 64-bit hashes plus extra fields with the
        given ``dtypes``. ``reducer`` receives those fields for an entire bucket, along with the lower
        32 bits of each hash as ``keys``. The upper 32 bits determine the bucket.
        """
        dtypes = {"keys": np.uint32, **dtypes}
        schema = ", ".join(
            ["block long", "bucket int", *(f"{name} binary" for name in dtypes)]
        )
        items_df = self.rows.mapInArrow(
            partial(_partition_by_bucket, question=question, buckets=self.buckets),
            schema,
        )

        def reduce_bucket(table: pa.Table) -> pa.Table:
            fields = {
                name: RaggedArray.from_arrow(table[name], dtype)
                for name, dtype in dtypes.items()
            }
            values = reducer(**{name: field.values for name, field in fields.items()})
            reply = RaggedArray(values, fields["keys"].offsets).to_arrow()
            return pa.table(
                {"block": table["block"], "bucket": table["bucket"], "reply": reply}
            )

        by_bucket = items_df.repartitionById(self.buckets, "bucket").groupBy("bucket")
        reduced_df = by_bucket.applyInArrow(
            reduce_bucket, "block long, bucket int, reply binary"
        )
        replies_df = checkpoint_and_clean_shuffle(
            reduced_df.groupBy("block").agg(
                F.expr("listagg(reply) WITHIN GROUP (ORDER BY bucket) AS reply")
            )
        )
        joined_df = self.rows.join(replies_df.hint("merge"), "block", "left")
        blocks_df = joined_df.withColumn(
            "replies", F.expr("array_append(replies, coalesce(reply, X''))")
        ).drop("reply")
        return replace(self, rows=blocks_df)

    def count(self, hash_func: Callable[[Block], np.ndarray]) -> BlockedCorpus:
        """Count occurrences of each hash across the corpus. Read the result with :func:`lookup_frequency_classes`."""

        def count_block_hashes(block: Block) -> tuple[np.ndarray, Fields]:
            hashes, counts = np.unique(hash_func(block), return_counts=True)
            return hashes, {
                "counts": counts.clip(max=np.iinfo(np.uint16).max).astype(np.uint16)
            }

        return self.ask(count_block_hashes, {"counts": np.uint16}, _merge_counts)


def frequency_class(count: np.ndarray | int) -> np.ndarray:
    """Quantise a count to one byte on a logarithmic scale. Only a count of 1 maps to 0."""
    return np.ceil(_STEPS_PER_DOUBLING * np.log2(count)).clip(max=255).astype(np.uint8)


def lookup_frequency_classes(hashes: np.ndarray, reply: np.ndarray) -> np.ndarray:
    """Return the frequency class of each of the ``hashes`` counted for a block.

    A hash has the same class in every block. About one in 2000 has a key collision that inflates its
    frequency, but frequencies are never underestimated.
    """
    return reply[np.unique(hashes, return_inverse=True)[1]]


def _merge_counts(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = keys.argsort()
    by_key = RaggedArray(counts[order], run_boundaries(keys[order]))
    classes = np.empty(len(keys), np.uint8)
    classes[order] = np.repeat(
        frequency_class(by_key.sums(by_key.values)), by_key.lengths
    )
    return classes


def _compress_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(
            RaggedArray.from_arrow(batch["text"]).lengths + _BYTES_PER_DOCUMENT,
            block_bytes,
        ):
            texts = RaggedArray.from_arrow(batch["text"][rows])
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays(
                        [0, len(texts)], batch["doc_id"][rows]
                    ),
                    "offsets": [texts.offsets.tobytes()],
                    "data": [zstandard.compress(texts.values)],
                    "size": [len(texts.values)],
                }
            )


def _decompress_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        for block_id, ids, offsets, data, replies in zip(
            *batch.select(["block", "ids", "offsets", "data", "replies"])
        ):
            values = np.frombuffer(zstandard.decompress(data.as_buffer()), np.uint8)
            texts = RaggedArray(values, np.frombuffer(offsets.as_py(), np.int64))
            yield block_id.as_py(), Block(
                ids.values,
                texts,
                [np.frombuffer(buf, np.uint8) for buf in replies.as_py()],
            )


def _partition_by_bucket(
    batches: Iterator[pa.RecordBatch],
    question: Callable[[Block], tuple[np.ndarray, Fields]],
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    for block_id, block in _decompress_blocks(batches):
        hashes, fields = question(block)
        bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int32)
        boundaries = run_boundaries(bucket_ids)
        columns = {
            "block": np.full(len(boundaries) - 1, block_id),
            "bucket": bucket_ids[boundaries[:-1]],
        }
        for name, field in {"keys": hashes.astype(np.uint32), **fields}.items():
            bucketed = (
                RaggedArray(field.values, field.offsets[boundaries])
                if isinstance(field, RaggedArray)
                else RaggedArray(field, boundaries)
            )
            columns[name] = bucketed.to_arrow()
        yield pa.record_batch(columns)
