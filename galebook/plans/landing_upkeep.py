"""Incrementally refresh the six core tables as forecast and order files arrive.

The national forecast and the totals per delivery time grow only with the date range, so tables derived
from them are fully rebuilt. Orders are unbounded, so a batch recomputes the join only for days on which it
contains orders or changes the forecast, including through interpolation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import day_key
from galebook.functions.parsing import feed_time
from galebook.functions.values import pushdown_barrier
from galebook.operators.batches import BACKLOG_BATCHES, split_by_arrival_time
from galebook.plans import forecast_orders
from galebook.plans.ingest import file_status, extract_order_rows, order_texts
from galebook.schemas import (
    FEED_COLUMNS,
    FORECAST_MEDIAN,
    FORECAST_SUM,
    ORDER_FIELDS,
    SLOT,
    VOLUME_MEDIAN,
    VOLUME_SUM,
)
from galebook.sinks.merging import append, get_rows_to_upsert, get_new_rows, upsert
from galebook.sinks.table import Table, by_day, by_id_range, by_month
from galebook.sinks.targets import FolderTarget
from galebook.sources.datasets import read_dataset
from galebook.sources.files import parse_header_flag
from galebook.sources.landing import split_csv_records, parse_csv_values
from galebook.sources.orders import order_column
from galebook.workspace import checkpoint, output_folder

FILE_ORDER = ("received_at", "file_id")


def parse_forecast_rows_by_header(files: DataFrame, header: bool) -> DataFrame:
    """Parse CSV files into the feed columns by each file's header, or by position if ``header`` is false."""
    split_files = files.select(
        *FILE_ORDER, pushdown_barrier(split_csv_records(F.col("body"))).alias("records")
    )
    names = (
        parse_csv_values(F.get("records", 0)) if header else F.lit(list(FEED_COLUMNS))
    )
    positions = F.transform(
        F.lit(list(FEED_COLUMNS)),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )
    mapped = split_files.withColumn("names", pushdown_barrier(names)).withColumn(
        "places", positions
    )
    records = mapped.select(*FILE_ORDER, "places", F.posexplode("records")).filter(
        F.col("pos") >= int(header)
    )
    parsed = records.withColumn(
        "values", pushdown_barrier(parse_csv_values(F.col("col")))
    )
    columns = (
        F.get("values", F.col("places")[index]).alias(name)
        for index, name in enumerate(FEED_COLUMNS)
    )
    return parsed.select(*FILE_ORDER, *columns)


class LandedTables:
    """Maintain the six core tables. Merges are idempotent and independent of batching and file order."""

    def __init__(
        self, spark: SparkSession, folder: str, header: bool | str = True
    ) -> None:
        self.header = parse_header_flag(header)
        self.tables = FolderTarget(spark, folder)
        self.set_aside = Table(
            spark, f"{folder}/files_set_aside", ["file_id"], by_id_range("file_id")
        )
        self.slots = Table(spark, f"{folder}/landed_slots", [SLOT], by_month("slot"))
        self.records = Table(
            spark,
            f"{folder}/landed_orders",
            ["digest", "record_no"],
            by_day("delivery_start"),
        )
        self.linear = Table(
            spark, f"{folder}/linear_orders", ORDER_FIELDS, by_id_range("record_id")
        )
        self.delivered = Table(spark, f"{folder}/delivered_orders", layout=by_day(SLOT))
        self.totals = Table(
            spark,
            f"{folder}/delivery_totals",
            ["delivery_start"],
            by_month("delivery_start"),
        )

    def merge(self, files: DataFrame) -> None:
        """Merge a batch of landing files into all tables."""
        validated = checkpoint(self._checked(files))
        upsert(
            self.set_aside,
            validated.filter("status != 'ok'").select("file_id", "file_path", "status"),
        )
        forecast = self._merge_forecast(
            validated.filter("status = 'ok' AND file_format = 'csv'")
        )
        affected_days = self._merge_orders(validated) | self._changed_days(forecast)

        orders = self.records.read(affected_days)
        lookup = forecast_orders.forecast_lookup(forecast)
        joined = forecast_orders.delivered_orders(lookup, orders.select(*ORDER_FIELDS))
        self.delivered.create(joined.schema)
        self.delivered.replace_partitions(joined, affected_days)
        volumes = orders.withColumnRenamed("ExecutedVolume", "volume")
        # Slots and orders are never deleted, so an upsert cannot leave stale totals behind.
        upsert(self.totals, forecast_orders.delivery_totals(forecast, volumes))
        for build_table in (
            forecast_orders.rolling_median,
            forecast_orders.daily_agg,
            forecast_orders.weekly_agg,
        ):
            self.tables.replace(build_table.__name__, build_table(self.totals.read()))
        # Write the forecast last so that a batch retried after a failure still detects the changed days.
        self.tables.replace("wind_forecast", forecast)

    def by_slot(self) -> DataFrame:
        """Join the stored tables into a summary of metrics for each forecast slot."""

        def read_metrics(table_name: str, key: Column, **columns: str) -> DataFrame:
            renamed = (F.col(source).alias(alias) for alias, source in columns.items())
            return self.tables.read(table_name).select(key, *renamed)

        slot = F.col(SLOT).alias("slot")
        slots = forecast_orders.forecast_by_slot(self.tables.read("wind_forecast"))
        pair_counts = (
            self.delivered.read().groupBy(slot).agg(F.count("*").alias("pair_count"))
        )
        medians = read_metrics(
            "rolling_median",
            slot,
            median_forecast=FORECAST_MEDIAN,
            median_volume=VOLUME_MEDIAN,
        )
        daily = read_metrics(
            "daily_agg", F.col("day"), day_forecast=FORECAST_SUM, day_volume=VOLUME_SUM
        )
        weekly = read_metrics(
            "weekly_agg",
            F.col("week"),
            week_forecast=FORECAST_SUM,
            week_volume=VOLUME_SUM,
        )
        return (
            slots.selectExpr("slot", "forecast_mean AS forecast_mw")
            .join(pair_counts, "slot", "left")
            .join(medians, "slot", "left")
            .join(daily, day_key("slot") == F.col("day"), "left")
            .join(weekly, F.weekofyear("slot") == F.col("week"), "left")
            .drop("day", "week")
            .fillna(0, ["pair_count"])
        )

    @staticmethod
    def _checked(files: DataFrame) -> DataFrame:
        """Add a ``status`` to each file and replace valid JSON bodies with ``records`` and a ``digest``."""
        is_valid_json = F.expr("status = 'ok' AND file_format = 'json'")
        parsed = files.withColumn(
            "status", pushdown_barrier(file_status())
        ).withColumns(
            {
                "records": F.when(is_valid_json, order_texts(F.col("body"))),
                "digest": F.when(is_valid_json, F.unhex(F.sha2("body", 256))),
                "body": F.expr("if(file_format = 'csv', body, NULL)"),
            }
        )
        is_missing_records = is_valid_json & F.col("records").isNull()
        return parsed.withColumn(
            "status",
            F.when(is_missing_records, "no_records").otherwise(F.col("status")),
        )

    def _merge_forecast(self, files: DataFrame) -> DataFrame:
        """Upsert the latest file's rows for each raw slot string and return the full cleaned forecast."""
        rows = parse_forecast_rows_by_header(files, self.header).filter(
            F.col(SLOT).isNotNull()
        )
        per_file = rows.groupBy(SLOT, *FILE_ORDER).agg(
            F.collect_set(F.struct(*FEED_COLUMNS)).alias("rows")
        )
        updates = checkpoint(per_file.withColumn("slot", feed_time(SLOT)))
        upsert(
            self.slots,
            get_rows_to_upsert(
                self.slots, updates, FILE_ORDER, placed_by=["slot"]
            ).drop("stored"),
        )
        return checkpoint(
            forecast_orders.clean_forecast(self.slots.read().select(F.inline("rows")))
        )

    def _merge_orders(self, documents: DataFrame) -> set[str]:
        """Append records from previously unseen bodies and return the delivery days of all ``documents``."""
        rows = checkpoint(
            extract_order_rows(documents, "digest").withColumn(
                "delivery_start", order_column("delivery_start")
            )
        )
        append(self.records, get_new_rows(self.records, rows))
        append(self.linear, get_new_rows(self.linear, rows.select(*ORDER_FIELDS)))
        return self.records.partitions_of(rows)

    def _changed_days(self, forecast: DataFrame) -> set[str]:
        self.tables.create("wind_forecast", forecast.schema)
        stored = self.tables.read("wind_forecast")
        return self.delivered.partitions_of(
            forecast.exceptAll(stored).union(stored.exceptAll(forecast))
        )


def refresh_tables_from_landing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    header: bool | str = True,
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Refresh the six core tables from the landing files and return a summary per slot.

    Files are merged in ``batches`` by arrival time. The latest CSV file containing a slot replaces its rows,
    and identical JSON bodies are deduplicated. Rejected files, including documents with ``no_records``, are
    listed in ``files_set_aside``. If ``header`` is false, CSV fields are mapped by position.
    """
    tables = LandedTables(spark, output_folder(spark, out_dir), header)
    for batch in split_by_arrival_time(
        read_dataset(spark, data_dir, "landing_files"), "received_at", batches
    ):
        tables.merge(batch)
    return tables.by_slot()
