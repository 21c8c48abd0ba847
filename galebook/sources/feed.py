"""Typed views of the national and per-site forecast feeds.

``slot`` is the time a row applies to. ``initial`` and ``latest`` are the first and most recent
forecasts for that slot and ``outturn`` is the measured output, all in MW.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.parsing import digits_only, feed_time, whole_number
from galebook.functions.values import pushdown_barrier
from galebook.operators.latest import latest_per_key
from galebook.schemas import INITIAL, LATEST, OUTTURN, SLOT
from galebook.sources.datasets import read_dataset

MEASURES = ("initial", "latest", "outturn")
SITE_SLOT = ("site_id", "slot")

# Ordering columns for deduplication: the row with the highest values is the current one for its slot.
ROW_ORDER = ("received_at", "row_id")
ISSUE_ORDER = ("received_at", "update_id")

_COLUMN_PARSERS = {
    "slot": lambda: pushdown_barrier(feed_time(SLOT)),
    "initial": lambda: digits_only(INITIAL),
    "latest": lambda: digits_only(LATEST),
    "outturn": lambda: whole_number(OUTTURN).cast("double"),
}


def drop_missing_slots(raw_df: DataFrame) -> DataFrame:
    """Drop rows whose raw slot is null. Unparseable slots are kept."""
    return raw_df.filter(F.col(SLOT).isNotNull())


def parse_feed(raw_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``columns``, parsing ``slot`` and the three measures from the raw strings when requested."""
    return raw_df.select(
        *(
            (
                _COLUMN_PARSERS[column]().alias(column)
                if isinstance(column, str) and column in _COLUMN_PARSERS
                else column
            )
            for column in columns
        )
    )


def parse_feed_with_valid_slots(raw_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Parse ``slot`` and ``columns``, dropping rows without a valid slot."""
    return parse_feed(raw_df, "slot", *columns).filter("slot IS NOT NULL")


def aggregate_max_by_slot(raw_df: DataFrame, *measures: str) -> DataFrame:
    """Return the maximum of each measure per slot, for feeds with no arrival order."""
    return (
        parse_feed_with_valid_slots(raw_df, *measures)
        .groupBy("slot")
        .agg(*(F.max(name).alias(name) for name in measures))
    )


def get_forecast_issues(updates_df: DataFrame) -> DataFrame:
    """Return updates with a valid slot and a non-null ``latest`` forecast, without deduplicating."""
    return parse_feed_with_valid_slots(updates_df, *ISSUE_ORDER, "latest").filter(
        "latest IS NOT NULL"
    )


def site_series(raw_df: DataFrame, *measures: str) -> DataFrame:
    """Return ``measures`` from the most recently received row for each site and slot.

    Slots have minute granularity, which bounds the number of rows per site in any time range.
    """
    versions_df = parse_feed_with_valid_slots(raw_df, "site_id", *ROW_ORDER, *measures)
    return latest_per_key(versions_df, SITE_SLOT, ROW_ORDER).select(
        *SITE_SLOT, *measures
    )


def read_site_series(spark: SparkSession, data_dir: str, *measures: str) -> DataFrame:
    """Read the per-site feed from ``data_dir`` and apply :func:`site_series`."""
    return site_series(read_dataset(spark, data_dir, "site_forecast_raw"), *measures)
