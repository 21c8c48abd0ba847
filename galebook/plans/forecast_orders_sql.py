"""DuckDB reference queries for the six core tables."""

from galebook.schemas import FEED_COLUMNS, INITIAL, LATEST, ORDER_FIELDS, OUTTURN, SLOT
from galebook.sources.views_sql import (
    FORECAST_CTE,
    PAGE_RECORDS_CTE,
    SIX_HOUR_FRAME,
    decimal_number,
    iso_time,
    trading_block,
    truncate_to_int,
)

WIND_FORECAST_SQL = f"""
WITH {FORECAST_CTE}
SELECT {", ".join(FEED_COLUMNS)}
FROM (SELECT * REPLACE (slot AS {SLOT}, initial AS {INITIAL}, latest AS {LATEST}, outturn AS {OUTTURN},
          {trading_block("slot")} AS EFA)
      FROM forecast)
"""

LINEAR_ORDERS_SQL = f"""
WITH {PAGE_RECORDS_CTE}
SELECT DISTINCT {", ".join(ORDER_FIELDS)} FROM page_records
"""

DELIVERED_ORDERS_SQL = f"""
WITH {PAGE_RECORDS_CTE}
SELECT wind.*, {", ".join(name for name in ORDER_FIELDS if name != "EFA")}
FROM ({WIND_FORECAST_SQL}) wind JOIN page_records ON {SLOT} = {iso_time("DeliveryStart")}
"""

ROLLING_MEDIAN_SQL = f"""
SELECT *,
    median({INITIAL}) OVER frame AS rolling_median_{INITIAL},
    median(ExecutedVolume) OVER frame AS rolling_median_ExecutedVolume
FROM (SELECT {SLOT}, sum({INITIAL}) AS {INITIAL},
          sum({truncate_to_int(decimal_number("ExecutedVolume"))})::BIGINT AS ExecutedVolume
      FROM ({DELIVERED_ORDERS_SQL}) GROUP BY ALL)
WINDOW frame AS (ORDER BY {SLOT} {SIX_HOUR_FRAME})
"""

JOINED_SUM_COLUMNS = f"sum({INITIAL}) AS sum_{INITIAL}, sum({decimal_number('ExecutedVolume')}) AS sum_ExecutedVolume"

DAILY_AGG_SQL = f"""
SELECT strftime({SLOT}, '%Y-%m-%d') AS "day", {JOINED_SUM_COLUMNS} FROM ({DELIVERED_ORDERS_SQL}) GROUP BY ALL
"""

WEEKLY_AGG_SQL = f"""
SELECT week({SLOT})::INTEGER AS "week", {JOINED_SUM_COLUMNS} FROM ({DELIVERED_ORDERS_SQL}) GROUP BY ALL
"""
