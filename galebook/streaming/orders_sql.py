"""DuckDB SQL equivalents of the order streams' final results."""

from galebook.plans.forecast_orders_sql import DELIVERED_ORDERS_SQL, JOINED_SUM_COLUMNS
from galebook.schemas import SLOT
from galebook.sources.views_sql import ORDERS_CTE, UPDATES_CTE

DAILY_TOTALS_SQL = f"""
SELECT strftime({SLOT}, '%Y-%m-%d') AS "day", count(*) AS pair_count, {JOINED_SUM_COLUMNS}
FROM ({DELIVERED_ORDERS_SQL}) GROUP BY ALL
"""

SLOT_POSITIONS_SQL = f"""
WITH {ORDERS_CTE}, {UPDATES_CTE},
volumes AS (
    SELECT delivery_start AS slot, count(*) AS orders, sum(volume) AS volume
    FROM archived WHERE delivery_start IS NOT NULL GROUP BY ALL),
newest AS (
    SELECT * FROM updates WHERE latest IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY slot ORDER BY received_at DESC, update_id DESC) = 1)
SELECT slot, coalesce(orders, 0) AS order_count, coalesce(volume, 0) AS volume_sum,
    latest AS forecast_mw, update_id
FROM volumes FULL JOIN newest USING (slot)
"""
