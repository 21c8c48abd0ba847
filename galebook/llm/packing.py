"""Pack tokenised documents into fixed-length training sequences.

Each document first fills as many complete sequences as it can; those tokens are never shuffled. The
remainder is its *tail*. Tails are bin-packed with the minimum bin slack heuristic, which needs only a
histogram of their lengths. Each tail's position then follows from its rank among tails of the same length.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galebook.llm.bin_slack import Placement, plan_bin_packing
from galebook.llm.bpe import TOKEN_ID, BytePairCodec, token_count
from galebook.llm.corpus import read_documents, shuffle_partitions
from galebook.workspace import checkpoint

CAPACITY = 1024
MAX_SLACK = 16
END_OF_DOCUMENT = 0

_SHARDS_PER_TASK = 4
# monotonically_increasing_id() stores the row number within each partition in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    capacity: int = CAPACITY,
    max_slack: int = MAX_SLACK,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and apply :func:`pack_tokens`. Null or empty text yields only ``end_id``."""
    token_ids = F.concat(
        codec.encode(text_column), F.lit(end_id.to_bytes(TOKEN_ID.itemsize, "little"))
    )
    tokens = docs.select(F.col(id_column).alias("doc_id"), token_ids.alias("ids"))
    return pack_tokens(tokens, capacity=capacity, max_slack=max_slack)


def pack_tokens(
    tokens: DataFrame, *, capacity: int = CAPACITY, max_slack: int = MAX_SLACK
) -> DataFrame:
    """Split each document's binary ``ids`` into chunks and assign them to sequences of ``capacity`` tokens.

    Returns one row per chunk, with ``doc_id``, its ``start`` and ``length`` within the document, its
    ``ids``, the document's ``doc_tokens``, a zero-based ``sequence_id`` and its ``offset`` in that sequence.
    Every sequence except the last has at most ``max_slack`` unused positions; a tail may be split once
    more to meet that limit. With ``max_slack=capacity``, tails are never split.

    All rows are packed, including duplicates and rows with a null id. Null or empty ``ids`` produce no
    chunks, other columns are ignored, and empty input returns an empty result. Tails of equal length
    are assigned positions based on their ids.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("The capacity has to be positive and the slack not negative")
    with_counts = tokens.select(
        "doc_id",
        "ids",
        token_count("ids").alias("doc_tokens"),
        F.spark_partition_id().alias("task"),
    )
    docs = checkpoint(with_counts).withColumns(
        {
            "windows": F.expr(f"doc_tokens div {capacity}"),
            "length": F.col("doc_tokens") % capacity,
        }
    )
    doc_sizes = checkpoint(
        docs.select("doc_id", "task", "windows", "length").filter("doc_tokens > 0")
    )
    # Safe to collect: at most one row per tail length, and lengths are below the capacity.
    length_stats = (
        doc_sizes.groupBy("length")
        .agg(F.count("*").alias("tails"), F.sum("windows").alias("windows"))
        .collect()
    )
    histogram = {row.length: row.tails for row in length_stats if row.length}
    n_full_sequences = sum(row.windows for row in length_stats)

    ranked_tails = _rank_tails(docs, doc_sizes, histogram, capacity)
    tail_chunks = _tail_pieces(
        ranked_tails,
        plan_bin_packing(histogram, capacity, max_slack),
        capacity,
        n_full_sequences,
    )
    chunks = _full_pieces(docs, doc_sizes, capacity).unionByName(tail_chunks)
    return chunks.select(
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"
    )


def _slice_ids(start: str, length: str) -> Column:
    return F.expr(
        f"substring(ids, int(({start}) * {TOKEN_ID.itemsize} + 1), int({length} * {TOKEN_ID.itemsize}))"
    )


def _full_pieces(docs: DataFrame, doc_sizes: DataFrame, capacity: int) -> DataFrame:
    """Build the chunks that fill a whole sequence, assigning sequence ids without shuffling the tokens.

    The broadcast ``partition_offsets`` table has one row per partition.
    """
    partition_counts = doc_sizes.groupBy("task").agg(F.sum("windows").alias("windows"))
    partition_offsets = partition_counts.selectExpr(
        "task", "sum(windows) OVER (ORDER BY task) - windows AS first"
    )
    chunks = docs.filter("windows > 0").join(F.broadcast(partition_offsets), "task")
    chunks = chunks.withColumn(
        "start", F.expr(f"explode(sequence(0, (windows - 1) * {capacity}, {capacity}))")
    )
    return chunks.select(
        "doc_id",
        "start",
        F.lit(capacity).cast("long").alias("length"),
        _slice_ids("start", str(capacity)).alias("ids"),
        "doc_tokens",
        (F.col("first") + F.monotonically_increasing_id() % _IDS_PER_TASK).alias(
            "sequence_id"
        ),
        F.lit(0).cast("long").alias("offset"),
    )


def _rank_tails(
    docs: DataFrame, doc_sizes: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Assign each tail a ``rank`` among tails of the same ``length``, sharding common lengths to avoid skew.

    The broadcast ``shard_offsets`` table has at most one row per length plus a few per shuffle partition.
    """
    tails_per_shard = max(
        1,
        sum(histogram.values())
        / (_SHARDS_PER_TASK * shuffle_partitions(docs.sparkSession)),
    )
    shards_per_length = ", ".join(
        str(math.ceil(histogram.get(length, 1) / tails_per_shard))
        for length in range(capacity)
    )
    shard = F.expr(
        f"pmod(xxhash64(doc_id, task), array({shards_per_length})[int(length)])"
    )

    shard_sizes = (
        doc_sizes.filter("length > 0").groupBy("length", shard.alias("shard")).count()
    )
    offset_expr = "sum(count) OVER (PARTITION BY length ORDER BY shard) - count"
    shard_offsets = shard_sizes.selectExpr("length", "shard", f"{offset_expr} AS rank")
    tails = docs.filter("length > 0").select(
        "doc_id",
        "doc_tokens",
        "length",
        shard.alias("shard"),
        _slice_ids("doc_tokens - length", "length").alias("ids"),
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("doc_id", "doc_tokens", "ids")
    )
    ranked_tails = tails.withColumn("place", rank_in_shard).join(
        F.broadcast(shard_offsets), ["length", "shard"]
    )
    return ranked_tails.withColumn("rank", F.expr("rank + place - 1"))


def _tail_pieces(
    ranked_tails: DataFrame,
    placements: list[Placement],
    capacity: int,
    first_sequence_id: int,
) -> DataFrame:
    """Look up each tail's position in the concatenated sequences and split it if it crosses a sequence boundary."""
    schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = ranked_tails.sparkSession.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in placements], schema)
    )
    matched = ranked_tails.join(F.broadcast(plan), "length").filter(
        "rank >= first AND rank < first + count"
    )
    positioned_tails = matched.selectExpr(
        "doc_id",
        "doc_tokens",
        "ids",
        "length AS tail",
        "position + (rank - first) div per_group * stride + (rank - first) % per_group * length AS position",
    )
    sequence_index = F.expr(
        f"explode(sequence(position div {capacity}, (position + tail - 1) div {capacity}))"
    )
    chunks = positioned_tails.withColumn("window", sequence_index).selectExpr(
        "*",
        f"greatest(window * {capacity} - position, 0) AS skipped",
        f"least((window + 1) * {capacity} - position, tail) - skipped AS length",
    )
    return chunks.select(
        "doc_id",
        F.expr("doc_tokens - tail + skipped AS start"),
        "length",
        _slice_ids("skipped", "length").alias("ids"),
        "doc_tokens",
        (F.col("window") + first_sequence_id).alias("sequence_id"),
        F.expr(f"(position + skipped) % {capacity} AS offset"),
    )


def assemble_sequences(
    chunks: DataFrame, *, capacity: int = CAPACITY, pad_id: int = END_OF_DOCUMENT
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``n_tokens``, chunk ``offsets`` and concatenated ``ids``.

    The ids are padded to ``capacity`` unless the token count is a power of two. Each group holds at most
    ``capacity`` tokens.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list("offset")).alias("offsets"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = F.rpad(
        "ids",
        capacity * TOKEN_ID.itemsize,
        F.lit(pad_id.to_bytes(TOKEN_ID.itemsize, "little")),
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document chunk's position in the 1024-token sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        read_documents(spark, data_dir), BytePairCodec(tokenizer_path)
    )
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
