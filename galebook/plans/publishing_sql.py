"""DuckDB SQL for the typed forecast and order tables."""

from galebook.schemas import (
    BID_COLUMNS,
    FEED_COLUMNS,
    FEED_TYPES,
    INITIAL,
    LATEST,
    OUTTURN,
    SLOT,
    TIME,
)
from galebook.sources.views_sql import (
    decimal_number,
    extract_digits,
    feed_time,
    iso_time,
    trading_block,
    truncate_to_int,
)

_FEED_TIMES = ", ".join(
    f"{feed_time(name)} AS {name}"
    for name, data_type in FEED_TYPES.items()
    if data_type == TIME
)
_PARSE_FAILURE_COUNT = " + ".join(
    f"(raw.{name} IS NOT NULL AND typed.{name} IS NULL)::INTEGER"
    for name in FEED_COLUMNS
    if name != "EFA"
)

TYPED_SITE_FEED_SQL = f"""
WITH raw AS (SELECT DISTINCT * EXCLUDE (received_at) FROM site_forecast_raw),
typed AS (
    SELECT * REPLACE (
        {_FEED_TIMES},
        {truncate_to_int(decimal_number("settlementPeriod"))} AS settlementPeriod,
        {extract_digits(INITIAL)} AS {INITIAL},
        {extract_digits(LATEST)} AS {LATEST},
        {truncate_to_int(decimal_number(OUTTURN))}::DOUBLE AS {OUTTURN},
        CASE WHEN lower(trim(activeFlag, ' ')) IN ('t', 'true', 'y', 'yes', '1') THEN true
             WHEN lower(trim(activeFlag, ' ')) IN ('f', 'false', 'n', 'no', '0') THEN false END AS activeFlag,
        {trading_block(feed_time(SLOT))} AS EFA)
    FROM raw)
SELECT typed.*, {_PARSE_FAILURE_COUNT} AS lost_values FROM typed JOIN raw USING (row_id)
"""

_ORDER_NUMBERS = ", ".join(
    f"try_cast({name}::VARCHAR AS DECIMAL(20, 6)) AS {name}"
    for name in ("EFA", *BID_COLUMNS)
)

PUBLISHED_ORDERS_SQL = f"""
SELECT DISTINCT * REPLACE (
    {iso_time("OrderEntryTime")} AS OrderEntryTime,
    {iso_time("DeliveryStart")} AS DeliveryStart,
    {iso_time("DeliveryEnd")} AS DeliveryEnd,
    CASE WHEN {decimal_number("ExecutedVolume")} IS NOT NULL
         THEN try_cast(ExecutedVolume AS DECIMAL(20, 6)) END AS ExecutedVolume,
    {_ORDER_NUMBERS})
FROM order_records
"""
