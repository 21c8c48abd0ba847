"""Exact deduplication: group by a 128-bit hash, then compare the bytes within each group.

Most texts are unique, and only their hashes are shuffled. Texts that share a hash are regrouped
by content, so a hash collision cannot merge different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.llm.corpus import (
    WHITE_SPACE,
    select_id_and_text,
    apply_dedup_decisions,
    read_documents,
    checkpoint_and_clean_shuffle,
)
from galebook.operators.joins import Lookup

DUPLICATES_PER_SHARD = 100


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit binary MD5 digest used as the grouping key."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored: str = WHITE_SPACE,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Map each row to the row to keep among those with the same text, excluding the ``ignored`` characters.

    The longest original text is kept, with ties broken by smallest id. The result has ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256`` of the normalised text and ``text_md5`` of the original.

    Null text is treated as empty, and all empty texts form one group. Null ids sort last. Identical input
    rows are counted and returned individually, and exactly one row per group is ``kept``. Other columns
    are ignored, texts are compared in full regardless of length, and empty input yields empty output.
    """
    content = F.col("text")
    for character in ignored:
        content = F.replace(content, F.lit(character))
    normalised = select_id_and_text(docs, id_column, text_column).select(
        "doc_id",
        F.length("text").alias("length"),
        F.md5("text").alias("text_md5"),
        content.alias("content"),
    )
    hashed = normalised.withColumns(
        {"hash": content_hash(F.col("content")), "text_sha256": F.sha2("content", 256)}
    )
    agg_exprs = [
        F.min(name).alias(name) for name in ("doc_id", "text_sha256", "text_md5")
    ]
    groups = checkpoint_and_clean_shuffle(
        hashed.groupBy("hash").agg(F.count("*").alias("group_size"), *agg_exprs)
    )

    unique_docs = groups.filter("group_size = 1").selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "group_size",
        "true AS kept",
        "text_sha256",
        "text_md5",
    )
    duplicate_hashes = groups.filter("group_size > 1").selectExpr(
        "hash", f"ceil(group_size / {DUPLICATES_PER_SHARD}) AS shards"
    )
    candidates = Lookup(duplicate_hashes, ["hash"]).join(hashed.drop("text_sha256"))
    return unique_docs.unionByName(
        _resolve_hash_collisions(
            checkpoint_and_clean_shuffle(
                candidates.withColumn("row", F.monotonically_increasing_id())
            )
        )
    )


def _resolve_hash_collisions(candidates: DataFrame) -> DataFrame:
    """Regroup rows that share a hash by content. Large groups are salted across ``shards`` to avoid join skew."""
    sort_key = F.expr(
        "struct(-length AS shortness, doc_id IS NULL AS nameless, doc_id, row)"
    )
    groups = candidates.groupBy("hash", "content", "shards").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    decisions = groups.withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
    salted = candidates.withColumn("shard", F.pmod(F.xxhash64("row"), "shards"))
    return salted.join(
        decisions.hint("merge"), ["hash", "shard", "content"]
    ).selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "row = best.row AS kept",
        "sha2(content, 256) AS text_sha256",
        "text_md5",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, preserving all columns."""
    decisions = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column
    )
    return apply_dedup_decisions(docs, decisions, id_column, text_column)


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which document is kept from each document's exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("text_md5")


EXACT_DUPLICATES_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
FROM compared
WINDOW best_first AS (PARTITION BY content ORDER BY length DESC, doc_id NULLS LAST)
"""
