"""Column names and schemas for the input datasets and the six target tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
NUMERIC = DecimalType(20, 6)
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def build_schema(fields: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the order of ``fields``."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def build_document_schema(record_type: DataType) -> StructType:
    """Build the schema of an order document, where ``result.records`` is an array of ``record_type``."""
    return build_schema({"result": build_schema({"records": ArrayType(record_type)})})


SLOT = "outTurnPublishingPeriodCommencingTime"
INITIAL = "initialForecastSpnGeneration"
LATEST = "latestForecastSpnGeneration"
LATEST_PUBLISHED = "latestForecastPublishingPeriodCommencingTime"
OUTTURN = "fuelTypeGeneration"

# The twelve forecast feed columns in file order, with their declared types. All are ingested as strings.
FEED_TYPES = {
    "Column1": TEXT,
    "recordType": TEXT,
    "startTimeOfHalfHrPeriod": TIME,
    "settlementPeriod": INT,
    "initialForecastPublishingPeriodCommencingTime": TIME,
    INITIAL: DOUBLE,
    LATEST_PUBLISHED: TIME,
    LATEST: DOUBLE,
    SLOT: TIME,
    OUTTURN: DOUBLE,
    "activeFlag": BOOLEAN,
    "EFA": INT,
}
FEED_COLUMNS = tuple(FEED_TYPES)
RAW_FEED_TYPES = dict.fromkeys(FEED_COLUMNS, TEXT)

# An order's bid has up to four points, each a price and the incremental volume offered at that price.
BID_POINTS = (("P1", "V1"), ("P2", "V2"), ("P3", "V3"), ("P4", "V4"))
BID_COLUMNS = tuple(name for point in BID_POINTS for name in point)

# The 24 fields of an order record, with their source types.
RAW_ORDER_TYPES = {
    "record_id": LONG,
    "OrderID": TEXT,
    "OrderPeriodID": TEXT,
    "TradeID": TEXT,
    "MarketName": TEXT,
    "BiddingLevelName": TEXT,
    "MemberName": TEXT,
    "Portfolio": TEXT,
    "OrderEntryUser": TEXT,
    "SettlementCurrency": TEXT,
    "OrderEntryTime": TEXT,
    "DeliveryStart": TEXT,
    "DeliveryEnd": TEXT,
    "EFA": DOUBLE,
    "ExecutedVolume": TEXT,
    **dict.fromkeys(BID_COLUMNS, DOUBLE),
    "full_text": TEXT,
}
ORDER_FIELDS = tuple(RAW_ORDER_TYPES)
ORDER_TYPES = {
    **RAW_ORDER_TYPES,
    **dict.fromkeys(("OrderEntryTime", "DeliveryStart", "DeliveryEnd"), TIME),
    **dict.fromkeys(("EFA", "ExecutedVolume", *BID_COLUMNS), NUMERIC),
}

# Order fields that are named differently in the exchange's export.
EXCHANGE_FIELD_ALIASES = {
    "record_id": "_id",
    "P1": "1P",
    "V1": "1V",
    "P2": "2P",
    "V2": "2V",
    "P3": "3P",
    "V3": "3V",
    "P4": "4P",
    "V4": "4V",
    "full_text": "_full_text",
}

DATASETS = {
    "forecast_raw": build_schema(RAW_FEED_TYPES),
    "forecast_updates": build_schema(
        {"update_id": LONG, "received_at": TIME, **RAW_FEED_TYPES}
    ),
    "site_forecast_raw": build_schema(
        {"row_id": LONG, "site_id": LONG, "received_at": TIME, **RAW_FEED_TYPES}
    ),
    "meter_readings": build_schema(
        {
            "reading_id": LONG,
            "site_id": LONG,
            "read_at": TIME,
            "received_at": TIME,
            "power_mw": DOUBLE,
        }
    ),
    "order_records": build_schema(RAW_ORDER_TYPES),
    "order_pages": build_schema(
        {"page_id": LONG, "fetched_at": TIME, "success": BOOLEAN}
    ).add(build_document_schema(build_schema(RAW_ORDER_TYPES))["result"]),
    "landing_files": build_schema(
        {
            "file_id": LONG,
            "file_path": TEXT,
            "file_format": TEXT,
            "received_at": TIME,
            "body": TEXT,
        }
    ),
}

FORECAST_SUM = f"sum_{INITIAL}"
VOLUME_SUM = "sum_ExecutedVolume"
FORECAST_MEDIAN = f"rolling_median_{INITIAL}"
VOLUME_MEDIAN = "rolling_median_ExecutedVolume"

DECLARED_TABLES = {
    "wind_forecast": build_schema(FEED_TYPES),
    "linear_orders": build_schema(ORDER_TYPES),
    "delivered_orders": build_schema({**FEED_TYPES, **ORDER_TYPES, "EFA": INT}),
    "rolling_median": build_schema(
        {"DeliveryStart": TIME, FORECAST_MEDIAN: NUMERIC, VOLUME_MEDIAN: NUMERIC}
    ),
    "daily_agg": build_schema(
        {"day": DATE, FORECAST_SUM: NUMERIC, VOLUME_SUM: NUMERIC}
    ),
    "weekly_agg": build_schema(
        {"week": NUMERIC, FORECAST_SUM: NUMERIC, VOLUME_SUM: NUMERIC}
    ),
}
