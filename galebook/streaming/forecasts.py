"""Streaming jobs for the wind farms' forecast feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from galebook.functions.calendar import SIX_HOURS, trading_block
from galebook.functions.values import digest
from galebook.operators.frames import with_rolling_medians
from galebook.operators.latest import latest_per_key
from galebook.schemas import RAW_FEED_TYPES
from galebook.sinks.merging import (
    AffectedFrames,
    append,
    get_rows_to_upsert,
    get_new_rows,
    upsert,
)
from galebook.sinks.table import Table, by_day
from galebook.sources.datasets import stream_dataset
from galebook.sources.feed import (
    MEASURES,
    ROW_ORDER,
    SITE_SLOT,
    parse_feed_with_valid_slots,
    parse_feed,
    drop_missing_slots,
)
from galebook.streaming.job import StreamJob
from galebook.workspace import checkpoint


class CleanForecasts(StreamJob):
    """Parse each site's feed rows and deduplicate them by a hash of the raw text."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.table = Table(
            spark,
            f"{self.folder}/clean_forecasts",
            ["site_id", "digest"],
            by_day("slot"),
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        row_hash = digest(RAW_FEED_TYPES).alias("digest")
        parsed_df = parse_feed(
            drop_missing_slots(batch_df), "site_id", "slot", *MEASURES, row_hash
        )
        append(self.table, get_new_rows(self.table, parsed_df))

    def read(self) -> DataFrame:
        return self.table.read().select(
            "site_id", "slot", trading_block("slot").alias("EFA"), *MEASURES
        )


def stream_clean_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse and deduplicate incoming site feed rows, and append them to ``clean_forecasts``.

    Duplicates are detected however late they arrive. Rows without a slot are dropped. Missing values
    are not imputed, so stored rows never need updating.
    """
    return CleanForecasts(spark, out_dir).catch_up(
        stream_dataset(spark, data_dir, "site_forecast_raw")
    )


class RollingMedians(StreamJob):
    """Maintain each site's series and six-hour rolling medians, recomputing only the affected window frames."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.series = Table(
            spark, f"{self.folder}/median_inputs", SITE_SLOT, by_day("slot")
        )
        self.medians = Table(
            spark, f"{self.folder}/site_medians", SITE_SLOT, by_day("slot")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        parsed_df = parse_feed_with_valid_slots(
            batch_df, "site_id", *ROW_ORDER, "initial", "outturn"
        )
        changed_df = checkpoint(
            get_rows_to_upsert(self.series, parsed_df, ROW_ORDER).drop("stored")
        )
        if self.series.exists():
            frames = AffectedFrames(changed_df, ["site_id"], "slot", SIX_HOURS)
            input_df = latest_per_key(
                frames.inputs(self.series).unionByName(changed_df), SITE_SLOT, ROW_ORDER
            )
            medians_df = frames.affected(self._medians(input_df))
        else:
            medians_df = self._medians(changed_df)
        upsert(self.medians, medians_df)
        # Write the series last so that a batch retried before this write detects the same changes.
        upsert(self.series, changed_df)

    def read(self) -> DataFrame:
        return self.medians.read()

    @staticmethod
    def _medians(series_df: DataFrame) -> DataFrame:
        median_cols = {"median_initial": "initial", "median_outturn": "outturn"}
        return with_rolling_medians(
            series_df, "slot", median_cols, keys=["site_id"]
        ).select(*SITE_SLOT, *median_cols)


def stream_rolling_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the site feed and maintain six-hour rolling medians of forecast and outturn in ``site_medians``.

    There is one row per site and slot. A late row or a correction updates every window frame containing
    its slot, so the table always matches a full recomputation over the rows received so far.
    """
    return RollingMedians(spark, out_dir).catch_up(
        stream_dataset(spark, data_dir, "site_forecast_raw")
    )
