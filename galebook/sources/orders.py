"""Flattened and typed views of the exchange's order records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galebook.functions.parsing import decimal_number, finite, iso_time
from galebook.functions.values import pushdown_barrier
from galebook.operators.latest import deduplicate_by_id
from galebook.schemas import BID_COLUMNS, BID_POINTS, ORDER_FIELDS
from galebook.sources.datasets import read_dataset

# Ordering columns for a record's page snapshots: the one with the highest values is the latest.
SNAPSHOT_ORDER = ("fetched_at", "page_id", "list_position")

# Maps each typed column to its parser and raw source field.
_COLUMN_PARSERS = {
    "product": (F.col, "BiddingLevelName"),
    "entered_at": (iso_time, "OrderEntryTime"),
    "delivery_start": (iso_time, "DeliveryStart"),
    "delivery_end": (iso_time, "DeliveryEnd"),
    "volume": (decimal_number, "ExecutedVolume"),
    **{name: (finite, name) for name in ("EFA", *BID_COLUMNS)},
}
_PARSED_COLUMNS = {
    name
    for name, (parser, _) in _COLUMN_PARSERS.items()
    if parser in (iso_time, decimal_number)
}


def prune_record_fields(pages_df: DataFrame, *fields: str) -> DataFrame:
    """Keep only ``fields`` in each page's nested records.

    Spark only applies nested schema pruning to multiple fields if they are selected before the array is exploded.
    """
    records = F.arrays_zip(
        *(F.col(f"result.records.{name}").alias(name) for name in fields)
    )
    return pages_df.withColumn("result", F.struct(records.alias("records")))


def page_records(pages_df: DataFrame) -> DataFrame:
    """Explode ``result.records`` into one row per record. Pages without records produce no rows."""
    return pages_df.select(F.explode("result.records").alias("record")).select(
        "record.*"
    )


def extract_page_snapshots(pages_df: DataFrame) -> DataFrame:
    """Return records with a non-null ``record_id``, along with their ``SNAPSHOT_ORDER`` columns."""
    exploded_records = F.posexplode("result.records").alias("list_position", "record")
    exploded_df = pages_df.select("fetched_at", "page_id", exploded_records)
    return exploded_df.select("record.*", *SNAPSHOT_ORDER).filter(
        "record_id IS NOT NULL"
    )


def extract_archive_snapshots(records_df: DataFrame) -> DataFrame:
    """Convert archived records to snapshots with null ordering columns, which sort before any page snapshot."""
    return records_df.selectExpr(
        *ORDER_FIELDS,
        "CAST(NULL AS timestamp_ntz) AS fetched_at",
        "CAST(NULL AS bigint) AS page_id",
        "CAST(NULL AS int) AS list_position",
    )


def order_column(name: str) -> Column:
    """Return the expression for the typed column ``name``, or the raw field if it has no parser."""
    parser, raw_field = _COLUMN_PARSERS.get(name, (F.col, name))
    return parser(raw_field)


def parse_orders(records_df: DataFrame, *columns: str) -> DataFrame:
    """Parse the typed ``columns`` from raw records, without deduplicating."""
    typed_columns = {
        name: (
            pushdown_barrier(order_column(name))
            if name in _PARSED_COLUMNS
            else order_column(name)
        )
        for name in columns
    }
    return records_df.select(
        *(column.alias(name) for name, column in typed_columns.items())
    )


def explode_bid_points(orders_df: DataFrame) -> DataFrame:
    """Unpivot the eight bid columns of typed orders into one row per bid point, numbered from 1.

    Each point offers ``offered_mw`` at its ``price``. ``offered_before`` is the cumulative volume of earlier points.
    """
    volume_exprs = [f"coalesce({volume_col}, 0)" for _, volume_col in BID_POINTS]
    point_exprs = [
        f"{index + 1}, {price_col}, {volume_exprs[index]}, {' + '.join(['0D', *volume_exprs[:index]])}"
        for index, (price_col, _) in enumerate(BID_POINTS)
    ]
    stack_expr = f"stack({len(point_exprs)}, {', '.join(point_exprs)}) AS (point, price, offered_mw, offered_before)"
    return orders_df.selectExpr("*", stack_expr).drop(*BID_COLUMNS)


def with_fills(points_df: DataFrame) -> DataFrame:
    """Add ``filled_mw`` to :func:`explode_bid_points` rows, keeping those with a positive offer and non-null ``volume``.

    An order's executed volume is allocated to its bid points sequentially.
    """
    offers_df = points_df.filter("offered_mw > 0 AND volume IS NOT NULL")
    return offers_df.withColumn(
        "filled_mw", F.expr("least(greatest(volume - offered_before, 0), offered_mw)")
    )


def read_orders(
    spark: SparkSession, data_dir: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Read ``record_id`` and the typed ``columns`` of archived records matching ``where``, deduplicated by ID.

    Archived rows with the same ``record_id`` are exact duplicates, so filtering and projection can run
    before deduplication to reduce the shuffle.
    """
    parsed_df = parse_orders(
        read_dataset(spark, data_dir, "order_records"), "record_id", *columns
    )
    return deduplicate_by_id(parsed_df.filter(where), "record_id")


def read_timed_orders(
    spark: SparkSession, data_dir: str, *columns: str, where: str = "true"
) -> DataFrame:
    """Like :func:`read_orders`, but include ``delivery_start`` and keep only orders where it is valid."""
    return read_orders(
        spark,
        data_dir,
        "delivery_start",
        *columns,
        where=f"delivery_start IS NOT NULL AND ({where})",
    )
