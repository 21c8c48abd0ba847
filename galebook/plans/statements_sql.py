"""DuckDB SQL for the monthly member statements."""

from galebook.plans.order_upkeep_sql import CURRENT_ORDERS_SQL
from galebook.sources.views_sql import decimal_number, iso_time

MEMBER_STATEMENTS_SQL = f"""
WITH final AS (
    SELECT *, {iso_time("DeliveryStart")} AS starts, {decimal_number("ExecutedVolume")} AS volume,
        epoch({iso_time("DeliveryEnd")} - {iso_time("DeliveryStart")}) / 3600 AS hours
    FROM ({CURRENT_ORDERS_SQL})
    QUALIFY OrderID IS NULL OR OrderPeriodID IS NULL
        OR record_id = max(record_id) OVER (PARTITION BY OrderID, OrderPeriodID)),
points AS (SELECT record_id, volume, unnest([P1, P2, P3, P4]) AS price, unnest([V1, V2, V3, V4]) AS mw FROM final),
stacked AS (
    SELECT *, sum(mw) OVER (PARTITION BY record_id ORDER BY price ROWS UNBOUNDED PRECEDING) - mw AS cheaper
    FROM points WHERE isfinite(price) AND isfinite(mw) AND mw > 0),
bids AS (
    SELECT record_id, sum(mw) AS offered, sum(price * least(mw, greatest(volume - cheaper, 0))) AS hourly
    FROM stacked GROUP BY ALL),
valued AS (
    SELECT *, coalesce(volume - offered <= 1e-6 AND hours > 0 AND hours <= 24, false) AS priced
    FROM final LEFT JOIN bids USING (record_id) WHERE starts IS NOT NULL AND volume > 0)
SELECT lower(trim(MemberName, ' ')) AS member, lower(trim(SettlementCurrency, ' ')) AS currency,
    strftime(starts, '%Y-%m') AS delivery_month,
    count(*) FILTER (priced) AS priced_count, count(*) FILTER (NOT priced) AS unpriced_count,
    sum(if(priced, volume * hours, 0)) AS energy_mwh, sum(if(priced, hourly * hours, 0)) AS bid_value
FROM valued GROUP BY ALL
"""
