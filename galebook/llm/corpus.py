"""Schemas and readers for the text corpus tables, plus helpers shared across operators."""

from __future__ import annotations

import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.operators.joins import Lookup
from galebook.workspace import checkpoint

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"

# ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, one row per document."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{data_dir}/conversations.parquet"
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string."""
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col(id_column).alias("doc_id"), null_to_empty(text_column).alias("text")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and have Spark delete its upstream shuffle files immediately."""
    conf = df.sparkSession.conf
    # The setting is read when the query is created, so it can be restored before execution.
    with _CONF_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        query = df.select("*")
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(query)


def apply_dedup_decisions(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter ``docs`` to the rows retained by deduplication, preserving all columns.

    ``decisions`` has one ``(doc_id, text_md5, group_size, kept)`` row per row of ``docs``. The join key is
    the id and text hash, so ids may be null or duplicated. At most one row is retained per key.
    """
    join_keys = ["doc_id", "text_md5"]
    decisions_by_key = (
        decisions.filter("group_size > 1")
        .groupBy(*join_keys)
        .agg(F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept"))
    )
    duplicate_lookup = Lookup(decisions_by_key.filter("NOT all_kept"), join_keys)
    keyed_docs = docs.select(
        F.col(id_column).alias("doc_id"),
        F.md5(null_to_empty(text_column)).alias("text_md5"),
        F.struct("*").alias("row"),
    )
    deduped = duplicate_lookup.join(keyed_docs, "left_anti")
    keep_one_keys = duplicate_lookup.table.filter("one_kept")
    if not keep_one_keys.isEmpty():
        deduped = deduped.unionByName(
            Lookup(keep_one_keys, join_keys)
            .join(keyed_docs, "left_semi")
            .dropDuplicates(join_keys)
        )
    return deduped.select("row.*")
