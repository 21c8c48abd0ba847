"""Monthly statements of each member's delivered energy, valued at its own bid prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.operators.latest import latest_per_key
from galebook.schemas import BID_COLUMNS, BID_POINTS
from galebook.sinks.targets import store
from galebook.sources.datasets import read_dataset
from galebook.sources.orders import (
    SNAPSHOT_ORDER,
    extract_archive_snapshots,
    extract_page_snapshots,
    parse_orders,
    prune_record_fields,
)
from galebook.workspace import checkpoint, output_folder

MAX_OVERFLOW_MW = 1e-6
MAX_DELIVERY_HOURS = 24

_LABEL_COLUMNS = (
    "record_id",
    "OrderID",
    "OrderPeriodID",
    "MemberName",
    "SettlementCurrency",
)
_RAW_FIELDS = (
    *_LABEL_COLUMNS,
    "DeliveryStart",
    "DeliveryEnd",
    "ExecutedVolume",
    *BID_COLUMNS,
)


def get_final_orders(records: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the latest version of each record, keeping only the last record of a resubmitted order period."""
    page_snapshots = extract_page_snapshots(prune_record_fields(pages, *_RAW_FIELDS))
    snapshots = page_snapshots.unionByName(
        extract_archive_snapshots(records).select(*page_snapshots.columns)
    )
    # Records missing either ID get a unique key so they are not deduplicated against each other.
    fallback_key = F.expr(
        "if(OrderID IS NULL OR OrderPeriodID IS NULL, record_id, NULL)"
    )
    latest = latest_per_key(snapshots, ["record_id"], SNAPSHOT_ORDER).withColumn(
        "loner", fallback_key
    )
    return latest_per_key(
        latest, ["OrderID", "OrderPeriodID", "loner"], ["record_id"]
    ).select(*_RAW_FIELDS)


def compute_order_values(records: DataFrame) -> DataFrame:
    """Return executed orders with a ``priced`` flag, ``energy_mwh`` and ``bid_value`` (both 0 if unpriced).

    Volume is allocated to bid points in ascending price order. An order cannot be priced if its volume
    exceeds the total offered, or if its delivery duration is missing or out of range.
    """
    parsed = parse_orders(
        records,
        *_LABEL_COLUMNS,
        "delivery_start",
        "delivery_end",
        "volume",
        *BID_COLUMNS,
    )
    points = F.array(
        *(
            F.struct(F.col(price).alias("price"), F.col(mw).alias("mw"))
            for price, mw in BID_POINTS
        )
    )
    offers = F.sort_array(
        F.filter(points, lambda point: point["price"].isNotNull() & (point["mw"] > 0))
    )

    def build_accumulator(unfilled: Column, value: Column) -> Column:
        return F.struct(unfilled.alias("unfilled"), value.alias("value"))

    def fill_bid_point(acc: Column, point: Column) -> Column:
        filled = F.least(acc["unfilled"], point["mw"])
        return build_accumulator(
            acc["unfilled"] - filled, acc["value"] + filled * point["price"]
        )

    executed = parsed.filter("delivery_start IS NOT NULL AND volume > 0").withColumns(
        {
            "fills": F.aggregate(
                offers, build_accumulator(F.col("volume"), F.lit(0.0)), fill_bid_point
            ),
            "hours": F.expr(
                "timestampdiff(MICROSECOND, delivery_start, delivery_end) / 3.6e9"
            ),
        }
    )
    return executed.selectExpr(
        *parsed.columns,
        f"(fills.unfilled <= {MAX_OVERFLOW_MW} AND hours > 0 AND hours <= {MAX_DELIVERY_HOURS}) IS TRUE AS priced",
        "if(priced, volume * hours, 0) AS energy_mwh",
        "if(priced, fills.value * hours, 0) AS bid_value",
    )


def monthly_member_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write executed energy and its value per member, currency and delivery month to ``member_statements``.

    Amendments and resubmissions are deduplicated, and names are trimmed and lowercased before grouping.
    Orders that cannot be priced are counted and written to ``unpriced_orders`` for manual review.
    """
    records, pages = (
        read_dataset(spark, data_dir, name) for name in ("order_records", "order_pages")
    )
    orders = checkpoint(compute_order_values(get_final_orders(records, pages)))
    out_dir = output_folder(spark, out_dir)
    store(
        orders.filter("NOT priced").drop("priced", "energy_mwh", "bid_value"),
        out_dir,
        "unpriced_orders",
    )
    statements = orders.groupBy(
        F.lower(F.trim("MemberName")).alias("member"),
        F.lower(F.trim("SettlementCurrency")).alias("currency"),
        F.expr("substring(string(date(delivery_start)), 1, 7) AS delivery_month"),
    ).agg(
        F.count_if("priced").alias("priced_count"),
        F.count_if(~F.col("priced")).alias("unpriced_count"),
        *(F.sum(name).alias(name) for name in ("energy_mwh", "bid_value")),
    )
    return store(statements, out_dir, "member_statements")
