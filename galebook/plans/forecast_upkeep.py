"""Incrementally maintain forecast series, handling duplicates, late-arriving rows and corrections.

As with orders, merges are idempotent and independent of batch boundaries and order. To recover
from a failure, rerun the incomplete batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import SIX_HOURS
from galebook.functions.parsing import feed_time
from galebook.operators.batches import BACKLOG_BATCHES, split_by_arrival_time
from galebook.operators.frames import with_rolling_medians
from galebook.operators.latest import latest_per_key
from galebook.schemas import SLOT
from galebook.sinks.merging import (
    AffectedFrames,
    append,
    append_and_read_groups,
    read_affected_partitions,
    get_new_rows,
    upsert,
)
from galebook.sinks.table import Table, by_day, by_id_range, by_month
from galebook.sources.datasets import read_dataset
from galebook.sources.feed import (
    ISSUE_ORDER,
    MEASURES,
    ROW_ORDER,
    SITE_SLOT,
    aggregate_max_by_slot,
    parse_feed_with_valid_slots,
)
from galebook.workspace import checkpoint, output_folder


class SiteSeries:
    """Maintain the latest row per site and slot, its version history, and rows rejected for invalid slots."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.current = Table(spark, f"{folder}/site_series", SITE_SLOT, by_day("slot"))
        self.versions = Table(
            spark, f"{folder}/site_versions", ["row_id"], by_day("slot")
        )
        self.rejected = Table(
            spark, f"{folder}/rows_without_slot", ["row_id"], by_id_range("row_id")
        )

    def merge(self, raw: DataFrame) -> None:
        """Append a batch of feed rows to the history and upsert the latest version of each affected slot."""
        append(
            self.rejected,
            get_new_rows(self.rejected, raw.filter(feed_time(SLOT).isNull())),
        )
        versions = append_and_read_groups(
            self.versions,
            parse_feed_with_valid_slots(raw, "site_id", *ROW_ORDER, *MEASURES),
            SITE_SLOT,
        )
        latest = versions.groupBy("slot", "site_id").agg(
            F.max(F.struct(*ROW_ORDER, *MEASURES)).alias("winner"),
            F.count("*").alias("version_count"),
        )
        upsert(self.current, latest.select(*SITE_SLOT, "winner.*", "version_count"))

    def read(self) -> DataFrame:
        """Return the current row for each site and slot."""
        return self.current.read().select(
            *SITE_SLOT, *MEASURES, "row_id", "received_at", "version_count"
        )


def upsert_site_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Upsert the most recently received row for each site and slot into ``site_series``.

    Rows are merged in ``batches`` by arrival time. The latest version overwrites the entire row, even
    with nulls, and ``version_count`` is the number of versions received. Rows with an unparseable
    slot are written to ``rows_without_slot``.
    """
    series = SiteSeries(spark, output_folder(spark, out_dir))
    for batch in split_by_arrival_time(
        read_dataset(spark, data_dir, "site_forecast_raw"), "received_at", batches
    ):
        series.merge(batch)
    return series.read()


class NationalSeries:
    """Maintain the national series using the latest non-null value of each measure."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.series = Table(
            spark, f"{folder}/national_series", ["slot"], by_month("slot")
        )
        self.issues = Table(
            spark, f"{folder}/national_issues", ["update_id"], by_day("slot")
        )

    def start_from(self, raw: DataFrame) -> None:
        """Initialize the series from the raw forecast if the table does not exist."""
        if not self.series.exists():
            default_columns = (
                "0L AS update_count",
                "CAST(NULL AS timestamp_ntz) AS last_update_at",
            )
            self.series.replace(
                aggregate_max_by_slot(raw, *MEASURES).selectExpr("*", *default_columns)
            )

    def merge(self, updates: DataFrame) -> None:
        """Append a batch of forecast updates to the history and upsert the affected slots."""
        history = append_and_read_groups(
            self.issues,
            parse_feed_with_valid_slots(updates, *ISSUE_ORDER, *MEASURES),
            ["slot"],
        )
        latest_values = (
            F.max_by(
                name, F.when(F.col(name).isNotNull(), F.struct(*ISSUE_ORDER))
            ).alias(f"issued_{name}")
            for name in MEASURES
        )
        slot_updates = history.groupBy("slot").agg(
            *latest_values,
            F.count("*").alias("update_count"),
            F.max("received_at").alias("last_update_at"),
        )
        merged = slot_updates.join(
            read_affected_partitions(self.series, history).select("slot", *MEASURES),
            "slot",
            "left",
        )
        values = (F.coalesce(f"issued_{name}", name).alias(name) for name in MEASURES)
        upsert(
            self.series,
            merged.select("slot", *values, "update_count", "last_update_at"),
        )

    def read(self) -> DataFrame:
        """Return the national series, one row per slot."""
        return self.series.read()


def merge_forecast_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Initialize ``national_series`` from the raw forecast and merge the forecast updates into it.

    Updates are partial, so each measure takes its latest non-null update, falling back to the slot's
    maximum in the raw forecast. New slots are inserted. Missing values are not interpolated.
    """
    national = NationalSeries(spark, output_folder(spark, out_dir))
    national.start_from(read_dataset(spark, data_dir, "forecast_raw"))
    national.merge(read_dataset(spark, data_dir, "forecast_updates"))
    return national.read()


class OutturnMedians:
    """Maintain the national outturn and its rolling six-hour median, before and after corrections."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(
            spark, f"{folder}/outturn_medians", ["slot"], by_month("slot")
        )

    def start_from(self, raw: DataFrame) -> None:
        """Initialize the table with the uncorrected medians if it does not exist."""
        if not self.table.exists():
            baseline = aggregate_max_by_slot(raw, "outturn").selectExpr(
                "slot",
                "outturn AS old_outturn",
                "outturn",
                "CAST(NULL AS timestamp_ntz) AS received_at",
                "CAST(NULL AS bigint) AS update_id",
            )
            self.table.replace(self._with_medians(baseline))

    def correct(self, updates: DataFrame) -> None:
        """Apply a batch of updates, recomputing only affected window frames and upserting only changed rows."""
        parsed_updates = parse_feed_with_valid_slots(updates, *ISSUE_ORDER, "outturn")
        # An update with a null outturn still inserts its slot, but ranks below any non-null correction.
        sort_keys = {
            name: F.when(F.col("outturn").isNotNull(), F.col(name))
            for name in ISSUE_ORDER
        }
        latest = checkpoint(
            latest_per_key(parsed_updates.withColumns(sort_keys), ["slot"], ISSUE_ORDER)
        )

        frames = AffectedFrames(latest, [], "slot", SIX_HOURS)
        stored = frames.inputs(self.table).select("slot", F.struct("*").alias("stored"))
        is_newer = "(received_at, update_id) > (stored.received_at, stored.update_id)"
        merged = stored.join(latest, "slot", "full").selectExpr(
            "slot",
            "stored.old_outturn",
            *(
                f"if({is_newer}, {name}, stored.{name}) AS {name}"
                for name in ("outturn", *ISSUE_ORDER)
            ),
            "stored",
        )
        restated = frames.affected(self._with_medians(merged))
        has_changed = "stored IS NULL OR (update_id, new_median) != (stored.update_id, stored.new_median)"
        upsert(self.table, restated.filter(has_changed).drop("stored"))

    def restatements(self) -> DataFrame:
        """Return the slots whose corrected median differs from the original."""
        medians = self.table.read().select("slot", "old_median", "new_median")
        return medians.filter("old_median IS DISTINCT FROM new_median")

    @staticmethod
    def _with_medians(df: DataFrame) -> DataFrame:
        return with_rolling_medians(
            df, "slot", {"old_median": "old_outturn", "new_median": "outturn"}
        )


def restate_rolling_median(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply outturn corrections to ``outturn_medians`` and return the medians that changed.

    A correction affects the medians for the next six hours. Each changed slot is returned with its
    ``old_median`` and ``new_median`` for downstream consumers.
    """
    medians = OutturnMedians(spark, output_folder(spark, out_dir))
    medians.start_from(read_dataset(spark, data_dir, "forecast_raw"))
    medians.correct(read_dataset(spark, data_dir, "forecast_updates"))
    return medians.restatements()
