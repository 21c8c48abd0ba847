"""Build packed training sequences from raw documents: filter, deduplicate, redact and pack.

Each stage takes the session, the output of the previous stage and the data directory. All stages
except the last preserve their input columns, including any extra ones. Texts are never truncated,
IDs may be null or duplicated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.llm.bpe import BytePairCodec
from galebook.llm.corpus import read_documents, read_labels
from galebook.llm.exact_dedup import drop_exact_duplicates
from galebook.llm.labelled import sample_training_examples
from galebook.llm.near_dedup import drop_near_duplicates
from galebook.llm.packing import pack_documents
from galebook.llm.quality import drop_low_quality, train_quality_model
from galebook.llm.secret_scan import redact_secrets
from galebook.session import build_session
from galebook.workspace import output_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop documents scoring below 0.3.

    Null and empty texts are scored like any other, and duplicate rows are kept or dropped together.
    If there are no labels, all documents are kept.
    """
    model = train_quality_model(
        sample_training_examples(docs, read_labels(spark, sf_dir), "quality")
    )
    return drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest ID.

    Null and blank texts count as duplicates of each other, as do identical rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are connected if they share 80% of their five-word shingles. Texts without words never
    match and are all kept. At most one copy of a duplicated row with words is kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    redacted_df = docs.select(
        F.struct("*").alias("row"), redact_secrets("text").alias("redacted")
    )
    n_chars = F.when(
        F.col("redacted") != F.col("row.text"), F.length("redacted")
    ).otherwise(F.col("row.n_chars"))
    updates = {"text": F.col("redacted"), "n_chars": n_chars}
    return redacted_df.select(
        *(updates.get(name, F.col("row")[name]).alias(name) for name in docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its chunks into 1024-token sequences. Null or empty text yields one end token."""
    return pack_documents(docs, BytePairCodec()).withColumn("ids_crc32", F.crc32("ids"))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet to a new subdirectory of ``out_dir`` named after the stage,
    then read back for the next stage. ``out_dir`` defaults to a new directory in shared storage.
    """
    output_root = output_folder(spark, out_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{output_root}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out", required=True, metavar="FOLDER", help="gets one new folder per stage"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data, args.out)


if __name__ == "__main__":
    main()
