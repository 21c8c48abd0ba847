"""Readers for the Parquet datasets in a data directory, each a file or directory named ``<dataset>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galebook.schemas import DATASETS

BYTES_PER_BATCH = 64 << 30


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(DATASETS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a dataset as a file stream, so that a backlog is processed in size-limited micro-batches."""
    reader = spark.readStream.schema(DATASETS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The stream reader only accepts a single file as a glob, and ignores files older than a week by default.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )
