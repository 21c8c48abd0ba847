"""Data quality reports on values that cleaning, interpolation or the join would silently drop or distort."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galebook.functions.calendar import on_half_hour
from galebook.functions.values import pushdown_barrier
from galebook.operators.latest import deduplicate_by_id
from galebook.operators.series import ChunkedSeries
from galebook.schemas import INITIAL, LATEST, ORDER_FIELDS
from galebook.sinks.targets import store
from galebook.sources.datasets import read_dataset
from galebook.sources.feed import (
    MEASURES,
    read_site_series,
    parse_feed_with_valid_slots,
)
from galebook.sources.orders import order_column, read_orders, parse_orders
from galebook.workspace import checkpoint, output_folder

# Matches a minus sign, decimal point or exponent, which cannot be stripped without changing the value.
MISPARSED_NUMBER_PATTERN = r"[.-][0-9]|[0-9][eE][0-9]"

OUTTURN_DEADLINE = timedelta(hours=2)


def add_quarantine_reasons(records: DataFrame) -> DataFrame:
    """Add a ``reasons`` array listing the validation checks that each raw order record fails."""
    checked_columns = ("entered_at", "delivery_start", "delivery_end", "volume")
    parsed_columns = {
        name: pushdown_barrier(order_column(name)) for name in checked_columns
    }
    checks = {
        "no_start": F.expr("delivery_start IS NULL"),
        "off_grid": ~on_half_hour("delivery_start"),
        "bad_end": F.expr("delivery_end IS NULL OR delivery_end <= delivery_start"),
        "late_entry": F.expr("entered_at > delivery_start"),
        "no_volume": F.expr("volume IS NULL"),
        "negative_volume": F.expr("volume < 0"),
    }
    reasons = F.array_remove(
        F.array(
            *(F.when(failed, reason).otherwise("") for reason, failed in checks.items())
        ),
        "",
    )
    return records.withColumns(parsed_columns).select(
        *ORDER_FIELDS, pushdown_barrier(reasons).alias("reasons")
    )


def quarantine_bad_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the archive into the tables ``accepted_orders`` and ``quarantined_orders``.

    An order is quarantined if its start is unparseable or not on a half hour, its end is not after its
    start, it was entered after its start, or its volume is unparseable or negative. Such orders would
    silently drop out of the join or distort its sums. Returns one row per quarantined order and reason.
    """
    validated = checkpoint(
        add_quarantine_reasons(
            deduplicate_by_id(
                read_dataset(spark, data_dir, "order_records"), "record_id"
            )
        )
    )
    out_dir = output_folder(spark, out_dir)
    store(
        validated.filter("size(reasons) = 0").drop("reasons"),
        out_dir,
        "accepted_orders",
    )
    quarantined = store(
        validated.filter("size(reasons) > 0"), out_dir, "quarantined_orders"
    )
    return quarantined.select("record_id", F.explode("reasons").alias("reason"))


def resubmitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order periods that appear more than once in the archive.

    An ``id_count`` of 1 indicates exact duplicates. Multiple record IDs indicate a resubmission, which
    survives deduplication and double-counts the volume. ``volume_conflict`` flags differing volumes.
    """
    period_keys = ["OrderID", "OrderPeriodID"]
    orders = parse_orders(
        read_dataset(spark, data_dir, "order_records"),
        *period_keys,
        "record_id",
        "volume",
    )
    return (
        orders.dropna(subset=period_keys)
        .groupBy(*period_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record_id").alias("id_count"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
            F.expr("(min(volume) < max(volume)) IS TRUE").alias("volume_conflict"),
        )
        .filter("row_count > 1")
    )


def forecast_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile how stripping non-digit characters affects the raw values, per site and forecast.

    Values are classified as ``absent``, ``no_digits``, ``plain``, ``decorated`` (parsed correctly, e.g.
    ``1,250 MW``) or ``distorted`` (e.g. ``12.5``). Returns a count, share and example for each category.
    """
    raw = read_dataset(spark, data_dir, "site_forecast_raw")
    rows = raw.selectExpr(
        "row_id", "site_id", f"{INITIAL} AS initial", f"{LATEST} AS latest"
    )
    values = deduplicate_by_id(rows, "row_id").unpivot(
        "site_id", ["initial", "latest"], "measure", "text"
    )
    text = F.col("text")
    kind = (
        F.when(text.isNull(), "absent")
        .when(~text.rlike("[0-9]"), "no_digits")
        .when(~text.rlike("[^0-9]"), "plain")
        .when(text.rlike(MISPARSED_NUMBER_PATTERN), "distorted")
        .otherwise("decorated")
    )
    # Raw strings repeat heavily, so pre-aggregate to classify each one only once per site and measure.
    kind_counts = (
        values.groupBy("site_id", "measure", "text")
        .count()
        .groupBy("site_id", "measure", kind.alias("kind"))
        .agg(F.sum("count").alias("value_count"), F.min("text").alias("example"))
    )
    share = F.col("value_count") / F.sum("value_count").over(
        Window.partitionBy("site_id", "measure")
    )
    return kind_counts.select(
        "site_id", "measure", "kind", "value_count", share.alias("share"), "example"
    )


def forecast_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of consecutive missing values in each site's current series, per measure.

    Length and ``kind`` indicate how reliable an imputed value is: an ``inner`` run is interpolated, a
    ``trailing`` run is forward-filled, and a ``leading`` run or one covering ``all`` rows stays null.
    """
    series = read_site_series(spark, data_dir, *MEASURES)
    with_neighbours = ChunkedSeries.by_calendar(series, ["site_id"], "slot").scan(
        neighbours=MEASURES
    )
    # Rows belong to the same run if they share the same non-null neighbours.
    stack_args = ", ".join(
        f"'{name}', {name} IS NULL, previous_{name}_at, next_{name}_at"
        for name in MEASURES
    )
    missing = with_neighbours.selectExpr(
        "site_id",
        "slot",
        f"stack({len(MEASURES)}, {stack_args}) AS (measure, missing, opened, closed)",
    ).filter("missing")
    kind = (
        F.when(F.expr("opened IS NULL AND closed IS NULL"), "all")
        .when(F.expr("opened IS NULL"), "leading")
        .when(F.expr("closed IS NULL"), "trailing")
        .otherwise("inner")
    )
    return (
        missing.groupBy("site_id", "measure", "opened", "closed")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.count("*").alias("row_count"),
            kind.alias("kind"),
        )
        .drop("opened", "closed")
    )


def feed_punctuality(
    spark: SparkSession, data_dir: str, deadline: timedelta = OUTTURN_DEADLINE
) -> DataFrame:
    """Report outturn latency (slot to first arrival) and the number of corrected slots, per site and day.

    This shows how long a job must wait for a day's data to be complete, and which sites delay it.
    """
    raw = read_dataset(spark, data_dir, "site_forecast_raw")
    slots = (
        parse_feed_with_valid_slots(raw, "site_id", "received_at", "outturn")
        .filter("outturn IS NOT NULL")
        .groupBy("site_id", "slot")
        .agg(
            (F.min("received_at") - F.col("slot")).cast("long").alias("delay"),
            (F.min("outturn") < F.max("outturn")).alias("corrected"),
        )
    )
    # A day has at most 1440 slots, so an exact median is cheap to compute.
    return slots.groupBy("site_id", F.to_date("slot").alias("slot_date")).agg(
        F.count("*").alias("slot_count"),
        F.count_if(F.col("delay") > deadline.total_seconds()).alias("late_count"),
        F.count_if("corrected").alias("corrected_count"),
        F.median("delay").alias("median_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def join_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out per day for the join on delivery time.

    ``idle_times`` counts forecast times without an order, ``unmatched_orders`` counts orders without a
    forecast, and ``joined_rows`` counts matched pairs. Orders without a parseable start are grouped under
    a null date.
    """
    forecast = parse_feed_with_valid_slots(
        read_dataset(spark, data_dir, "forecast_raw").distinct()
    )
    forecast_counts = forecast.groupBy("slot").agg(F.count("*").alias("forecasts"))
    order_totals = (
        read_orders(spark, data_dir, "delivery_start", "volume")
        .groupBy(F.col("delivery_start").alias("slot"))
        .agg(F.count("*").alias("orders"), F.sum("volume").alias("volume"))
    )
    joined = forecast_counts.join(order_totals, "slot", "full").fillna(0)
    return joined.groupBy(F.to_date("slot").alias("delivery_date")).agg(
        F.expr("count_if(forecasts > 0) AS forecast_times"),
        F.expr("count_if(orders = 0) AS idle_times"),
        F.expr("sum(orders) AS order_count"),
        F.expr("sum(if(forecasts = 0, orders, 0)) AS unmatched_orders"),
        F.expr("sum(if(forecasts = 0, volume, 0)) AS unmatched_volume"),
        F.expr("sum(forecasts * orders) AS joined_rows"),
    )
