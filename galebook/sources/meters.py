"""A cleaned view of the wind farm meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galebook.functions.parsing import finite
from galebook.operators.latest import deduplicate_by_id
from galebook.sources.datasets import read_dataset

READING_ORDER = ("read_at", "reading_id")


def clean_readings(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Drop readings without a timestamp and set non-finite power values to null. Duplicates are kept."""
    power = finite("power_mw").alias("power_mw")
    return raw_df.filter("read_at IS NOT NULL").select(
        "reading_id", "site_id", "read_at", power, *columns
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings in ``data_dir``, apply :func:`clean_readings` and deduplicate by ``reading_id``."""
    return deduplicate_by_id(
        clean_readings(read_dataset(spark, data_dir, "meter_readings")), "reading_id"
    )
