"""Streaming jobs for the exchange's orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.calendar import day_key
from galebook.plans.forecast_orders import (
    delivered_orders,
    forecast_lookup,
    read_forecast,
)
from galebook.schemas import FORECAST_SUM, INITIAL, SLOT, VOLUME_SUM
from galebook.sinks.merging import merge_aggregates, append, get_new_rows
from galebook.sinks.table import Table, by_day, by_month
from galebook.sources.datasets import stream_dataset
from galebook.sources.feed import ISSUE_ORDER, get_forecast_issues
from galebook.sources.orders import order_column, page_records, parse_orders
from galebook.streaming.job import StreamJob
from galebook.workspace import checkpoint


class DailyTotals(StreamJob):
    """Join streamed order pages to a static, cleaned ``forecast`` and maintain delivered orders and daily totals."""

    def __init__(
        self, spark: SparkSession, forecast: DataFrame, out_dir: str | None = None
    ) -> None:
        super().__init__(spark, out_dir)
        self.forecast = forecast_lookup(forecast)
        self.delivered = Table(
            spark, f"{self.folder}/streamed_delivered_orders", layout=by_day(SLOT)
        )
        self.totals = Table(
            spark, f"{self.folder}/streamed_daily_agg", ["day"], by_month("day")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        joined_df = checkpoint(delivered_orders(self.forecast, page_records(batch_df)))
        append(self.delivered, joined_df, batch_id)
        metrics_df = joined_df.select(
            day_key(SLOT).alias("day"),
            F.lit(1).alias("pair_count"),
            F.col(INITIAL).alias(FORECAST_SUM),
            order_column("volume").alias(VOLUME_SUM),
        )
        merge_aggregates(
            self.totals,
            metrics_df,
            dict.fromkeys(("pair_count", FORECAST_SUM, VOLUME_SUM), F.sum),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.totals.read()


def stream_daily_agg(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream order pages, join them to the static national forecast and maintain daily totals.

    The joined rows are appended to ``streamed_delivered_orders``. ``streamed_daily_agg`` holds their count
    and the same sums as the batch job's daily table, without waiting for its next run.
    """
    job = DailyTotals(spark, read_forecast(spark, data_dir), out_dir)
    return job.catch_up(stream_dataset(spark, data_dir, "order_pages"))


def build_position_events(records_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union orders and forecast issues into one stream keyed by ``slot``. A row has a ``record_id`` or an ``issue``."""
    orders_df = parse_orders(records_df, "delivery_start", "record_id", "volume").toDF(
        "slot", "record_id", "volume"
    )
    issues_df = get_forecast_issues(updates_df).select(
        "slot", F.struct(*ISSUE_ORDER, "latest").alias("issue")
    )
    return orders_df.filter("slot IS NOT NULL").unionByName(
        issues_df, allowMissingColumns=True
    )


class SlotPositions(StreamJob):
    """Maintain the executed volume and latest forecast per delivery slot from :func:`build_position_events`."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        super().__init__(spark, out_dir)
        self.orders = Table(
            spark, f"{self.folder}/counted_orders", ["record_id"], by_day("slot")
        )
        self.positions = Table(
            spark, f"{self.folder}/slot_positions", ["slot"], by_month("slot")
        )

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        new_orders_df = get_new_rows(
            self.orders, batch_df.filter("issue IS NULL").drop("issue")
        )
        issues_df = batch_df.filter("issue IS NOT NULL").selectExpr(
            "slot", "0 AS order_count", "0D AS volume_sum", "issue"
        )
        order_totals_df = new_orders_df.groupBy("slot").agg(
            F.count("*").alias("order_count"),
            F.zeroifnull(F.sum("volume")).alias("volume_sum"),
        )
        updates_df = order_totals_df.unionByName(issues_df, allowMissingColumns=True)
        merge_aggregates(
            self.positions,
            updates_df,
            {"order_count": F.sum, "volume_sum": F.sum, "issue": F.max},
            batch_id,
        )
        # Write the orders last so that a batch retried before this write still treats them as new.
        append(self.orders, new_orders_df)

    def read(self) -> DataFrame:
        return self.positions.read().selectExpr(
            "slot",
            "order_count",
            "volume_sum",
            "issue.latest AS forecast_mw",
            "issue.update_id",
        )


def stream_slot_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream orders and forecast issues together and maintain one row per slot in ``slot_positions``.

    Each row holds the cumulative executed volume and the latest forecast. A slot may appear in either
    stream first, and duplicate orders are counted once.
    """
    records_df, updates_df = (
        stream_dataset(spark, data_dir, name)
        for name in ("order_records", "forecast_updates")
    )
    return SlotPositions(spark, out_dir).catch_up(
        build_position_events(records_df, updates_df)
    )
