"""Incrementally maintain the order tables as new pages arrive.

Each merge compares a batch with the stored data and applies only the delta. Batches can therefore be
split arbitrarily, replayed or reordered, and an interrupted batch is recovered by merging it again.
Records are partitioned by ID range, and a batch reads and writes only the partitions it affects.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.values import digest, file_row_id
from galebook.operators.batches import BACKLOG_BATCHES, split_by_arrival_time
from galebook.operators.joins import join_lookup
from galebook.operators.latest import deduplicate_by_id
from galebook.operators.series import ChunkedSeries
from galebook.schemas import ORDER_FIELDS, RAW_ORDER_TYPES
from galebook.sinks.merging import append_and_read_groups, get_rows_to_upsert, upsert
from galebook.sinks.table import PartitionSpec, Table, by_id_range
from galebook.sources.datasets import read_dataset
from galebook.sources.orders import (
    SNAPSHOT_ORDER,
    extract_archive_snapshots,
    order_column,
    extract_page_snapshots,
    prune_record_fields,
)
from galebook.workspace import checkpoint, output_folder

BY_RECORD = by_id_range("record_id")
BY_DELIVERY_DATE = PartitionSpec("delivery_date", "delivery_date")


class CurrentOrders:
    """Table of each record's latest version, with an ``outcome`` relative to the archived version.

    When an archived version is overwritten, its digest is retained for later change detection.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, f"{folder}/current_orders", ["record_id"], BY_RECORD)

    def start_from(self, records: DataFrame, position: Column | None = None) -> None:
        """Initialize the table from the archive if it does not exist. Passing a row ``position`` saves a scan."""
        if not self.table.exists():
            tracking_columns = {
                "archived_digest": F.lit(None).cast("binary"),
                "outcome": F.lit("unchanged"),
            }
            deduplicated = deduplicate_by_id(
                records, "record_id", wide=True, position=position
            )
            self.table.replace(
                extract_archive_snapshots(deduplicated).withColumns(tracking_columns)
            )

    def merge(self, pages: DataFrame) -> None:
        """Upsert the records in ``pages`` that are new or more recent than the stored version."""
        ids = extract_page_snapshots(prune_record_fields(pages, "record_id"))
        updates = get_rows_to_upsert(
            self.table, extract_page_snapshots(pages), SNAPSHOT_ORDER, keys=ids
        )
        replaces_archived = F.expr("stored IS NOT NULL AND stored.page_id IS NULL")
        replaced_digest = F.when(
            replaces_archived, digest(RAW_ORDER_TYPES, within="stored")
        )
        updates = updates.withColumn(
            "archived_digest",
            replaced_digest.otherwise(F.col("stored.archived_digest")),
        )
        archived_digest = F.col("archived_digest")
        outcome = F.when(archived_digest.isNull(), "inserted").when(
            archived_digest == digest(RAW_ORDER_TYPES), "unchanged"
        )
        upsert(
            self.table,
            updates.withColumn("outcome", outcome.otherwise("updated")).drop("stored"),
        )

    def read(self) -> DataFrame:
        """Return one row per record."""
        return self.table.read().select(*ORDER_FIELDS, "outcome")


def upsert_linear_orders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Initialize ``current_orders`` from the archive and upsert the latest version of each record.

    Pages are split into ``batches`` by fetch time. A newer version overwrites the entire record, and
    nothing is deleted. ``outcome`` is ``inserted``, ``updated`` or ``unchanged``, relative to the
    archive.
    """
    orders = CurrentOrders(spark, output_folder(spark, out_dir))
    orders.start_from(read_dataset(spark, data_dir, "order_records"), file_row_id())
    for pages in split_by_arrival_time(
        read_dataset(spark, data_dir, "order_pages"), "fetched_at", batches
    ):
        orders.merge(pages)
    return orders.read()


def build_version_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot that differs from the previous one, with its validity interval."""
    changes = ChunkedSeries.by_rank(
        snapshots, ["record_id"], SNAPSHOT_ORDER
    ).changes_in("digest")
    return _select_version_columns(changes.scan(neighbours=["fetched_at"]))


def _build_single_versions(snapshots: DataFrame) -> DataFrame:
    """Fast path of :func:`build_version_history` for single-snapshot records, with no comparison or shuffle."""
    return _select_version_columns(
        snapshots.selectExpr(
            "*", "1 AS position", "CAST(NULL AS timestamp_ntz) AS next_fetched_at"
        )
    )


def _select_version_columns(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        "record_id",
        "int(position) AS version_no",
        "fetched_at AS valid_from",
        "next_fetched_at AS valid_to",
        "next_fetched_at IS NULL AS is_current",
        "ExecutedVolume",
        "TradeID",
    )


class OrderHistory:
    """SCD Type 2 history of every record.

    All snapshots are retained, because a late-arriving page can turn an unchanged snapshot into a new version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.sightings = Table(
            spark,
            f"{folder}/order_sightings",
            ["record_id", "page_id", "list_position"],
            BY_RECORD,
        )
        self.versions = Table(
            spark, f"{folder}/order_versions", ["record_id", "version_no"], BY_RECORD
        )

    def extend(self, pages: DataFrame, archive: DataFrame | None = None) -> None:
        """Append ``pages`` and the optional ``archive``, and rebuild history for the affected records only."""
        snapshots = extract_page_snapshots(pages)
        if archive is not None:
            snapshots = snapshots.unionByName(extract_archive_snapshots(archive))
        fields = ("record_id", *SNAPSHOT_ORDER, "ExecutedVolume", "TradeID")
        incoming = snapshots.select(*fields, digest(RAW_ORDER_TYPES).alias("digest"))
        affected = append_and_read_groups(
            self.sightings, incoming, ["record_id"], mark_alone=True
        )
        single_snapshot, multi_snapshot = (
            affected.filter(condition).drop("alone")
            for condition in ("alone", "NOT alone")
        )
        # Adding a snapshot never reduces the version count, so the upsert leaves no stale versions.
        upsert(
            self.versions,
            build_version_history(multi_snapshot),
            in_place=_build_single_versions(single_snapshot),
        )

    def read(self) -> DataFrame:
        """Return one row per record and version."""
        return self.versions.read()


def order_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain ``order_versions``, which supports point-in-time reconstruction of the order book.

    A record gets a new version whenever its snapshot in a page differs from the previous one. A version
    is valid from that page's ``fetched_at`` (null for the archived version) until the next version begins.
    """
    history = OrderHistory(spark, output_folder(spark, out_dir))
    archive = (
        None
        if history.versions.exists()
        else read_dataset(spark, data_dir, "order_records")
    )
    history.extend(read_dataset(spark, data_dir, "order_pages"), archive)
    return history.read()


class DailyVolume:
    """Order count and volume per delivery date, with a ledger of each record's contribution.

    Each day also stores ``shares``, its partial aggregates per ledger partition. A refresh recomputes only
    the changed partitions, which avoids the rounding error that subtracting old volumes would accumulate.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.ledger = Table(spark, f"{folder}/volume_ledger", ["record_id"], BY_RECORD)
        self.baseline = Table(spark, f"{folder}/archived_daily_volume")
        self.totals = Table(
            spark, f"{folder}/daily_volume", ["delivery_date"], BY_DELIVERY_DATE
        )

    def start_from(self, records: DataFrame) -> None:
        """Initialize the ledger, baseline and totals from the archive if the totals do not exist."""
        if not self.totals.exists():
            self.ledger.replace(
                deduplicate_by_id(
                    self._entries(extract_archive_snapshots(records)), "record_id"
                )
            )
            self.baseline.replace(self._per_day(self._shares(self.ledger.read())))
            self.totals.replace(self.baseline.read())

    def refresh(self, pages: DataFrame) -> None:
        """Recompute totals for the old and new dates of the records in ``pages``, touching no other date."""
        snapshots = extract_page_snapshots(
            prune_record_fields(pages, "record_id", "DeliveryStart", "ExecutedVolume")
        )
        updates = checkpoint(
            get_rows_to_upsert(self.ledger, self._entries(snapshots), SNAPSHOT_ORDER)
        )
        affected_dates = (
            updates.select("delivery_date")
            .union(updates.select("stored.delivery_date"))
            .dropna()
        )
        days = self.totals.partitions_of(affected_dates)
        id_ranges = self.ledger.partitions_of(updates)

        unchanged = join_lookup(
            self.ledger.read(id_ranges),
            updates.select("record_id"),
            ["record_id"],
            "left_anti",
        )
        recomputed = self._shares(unchanged.unionByName(updates.drop("stored")))
        stored = self.totals.read(days).select("delivery_date", F.inline("shares"))
        subtotals = stored.filter(
            ~F.col("range").cast("string").isin(id_ranges)
        ).unionByName(
            recomputed.filter(F.col("delivery_date").cast("string").isin(days))
        )
        self.totals.replace_partitions(self._per_day(subtotals), days)
        # Update the ledger last so that a retried refresh can still find the records' old delivery dates.
        upsert(self.ledger, updates.drop("stored"))

    def changes(self) -> DataFrame:
        """Return the archived and current totals for each day."""
        before, after = (
            table.read().selectExpr(
                "delivery_date",
                f"order_count AS orders_{suffix}",
                f"volume AS volume_{suffix}",
            )
            for suffix, table in (("before", self.baseline), ("after", self.totals))
        )
        days = before.join(after, "delivery_date", "full").fillna(0)
        return days.select(
            "delivery_date",
            "orders_before",
            "orders_after",
            "volume_before",
            "volume_after",
        )

    @staticmethod
    def _entries(snapshots: DataFrame) -> DataFrame:
        day = F.to_date(order_column("delivery_start")).alias("delivery_date")
        return snapshots.select(
            "record_id", *SNAPSHOT_ORDER, day, order_column("volume").alias("volume")
        )

    @staticmethod
    def _shares(entries: DataFrame) -> DataFrame:
        dated = entries.filter("delivery_date IS NOT NULL")
        grouped = dated.groupBy(
            "delivery_date", F.expr(BY_RECORD.expression).alias("range")
        )
        return grouped.agg(
            F.count("*").alias("order_count"),
            F.expr("coalesce(sum(volume), 0) AS volume"),
        )

    @staticmethod
    def _per_day(subtotals: DataFrame) -> DataFrame:
        sum_columns = ("order_count", "volume")
        subtotal_list = F.collect_list(F.struct("range", *sum_columns)).alias("shares")
        return subtotals.groupBy("delivery_date").agg(
            *(F.sum(name).alias(name) for name in sum_columns), subtotal_list
        )


def refresh_daily_volume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the order pages to ``daily_volume`` and return each day's totals before and after.

    Only the latest version of an amended order counts, and it may move to another day. Only the
    affected days are written, and the result matches a full rebuild.
    """
    daily = DailyVolume(spark, output_folder(spark, out_dir))
    daily.start_from(read_dataset(spark, data_dir, "order_records"))
    daily.refresh(read_dataset(spark, data_dir, "order_pages"))
    return daily.changes()


class OrderArchive:
    """Raw records partitioned by ``delivery_date``, so each day can be read or overwritten independently."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = Table(spark, f"{folder}/orders_by_day", layout=BY_DELIVERY_DATE)

    def write(self, records: DataFrame) -> DataFrame:
        """Overwrite the entire archive and return the stored data."""
        self.table.replace(self._by_day(records))
        return self.read()

    def backfill(self, records: DataFrame, first_day: date, last_day: date) -> None:
        """Overwrite the partitions in the inclusive date range from ``records``, clearing days with no rows."""
        days = {
            str(first_day + timedelta(offset))
            for offset in range((last_day - first_day).days + 1)
        }
        rows = self._by_day(records).filter(
            F.col("delivery_date").between(first_day, last_day)
        )
        self.table.create(rows.schema)
        self.table.replace_partitions(rows, days)

    def read(self) -> DataFrame:
        """Return all records. Filtering on ``delivery_date`` enables partition pruning."""
        return self.table.read()

    @staticmethod
    def _by_day(records: DataFrame) -> DataFrame:
        dated = records.withColumn(
            "delivery_date", F.to_date(order_column("delivery_start"))
        )
        # Include the date in the deduplication key so that a backfill shuffles only the requested days.
        return deduplicate_by_id(dated, "record_id", "delivery_date")


def archive_orders_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write deduplicated raw orders to ``orders_by_day``, partitioned by UTC delivery date.

    Orders without a parseable start go to the null partition. Returns daily statistics read back from
    the archive for validation. Use :meth:`OrderArchive.backfill` to overwrite a date range.
    """
    archive = OrderArchive(spark, output_folder(spark, out_dir))
    return (
        archive.write(read_dataset(spark, data_dir, "order_records"))
        .groupBy("delivery_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
            F.sum(order_column("volume")).alias("volume"),
        )
    )
