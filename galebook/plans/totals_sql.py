"""DuckDB SQL for the order archive aggregations."""

from galebook.sources.views_sql import (
    FORECAST_CTE,
    ORDERS_CTE,
    SIX_HOUR_FRAME,
    trading_block,
    truncate_to_int,
)

TRADING_BLOCK_TOTALS_SQL = f"""
WITH {FORECAST_CTE}, {ORDERS_CTE}
SELECT (slot + INTERVAL 1 HOUR)::DATE AS trading_day, {trading_block("slot")} AS EFA,
    count(*) AS pair_count, sum(initial) AS forecast_sum, sum(volume) AS volume_sum
FROM forecast JOIN archived ON slot = delivery_start GROUP BY 1, 2
"""

DAILY_TOTALS_COUNTED_ONCE_SQL = f"""
WITH {FORECAST_CTE}, {ORDERS_CTE}
SELECT slot::DATE AS delivery_date, count(*) AS time_count, sum(orders)::BIGINT AS order_count,
    sum(wind) AS forecast_sum, sum(volume) AS volume_sum
FROM (SELECT slot, avg(initial) AS wind FROM forecast GROUP BY ALL)
JOIN (SELECT delivery_start AS slot, count(*) AS orders, sum(volume) AS volume FROM archived GROUP BY ALL)
    USING (slot)
GROUP BY ALL
"""

LOCAL_CLOCK_BLOCK_TOTALS_SQL = f"""
WITH {ORDERS_CTE},
clocked AS (
    SELECT *, timezone('Europe/London', timezone('UTC', delivery_start)) AS local_start,
        {trading_block("local_start")} AS local_block
    FROM archived WHERE delivery_start IS NOT NULL)
SELECT (local_start + INTERVAL 1 HOUR)::DATE AS trading_day, local_block,
    count(*) AS order_count, sum(volume) AS volume_sum,
    count(*) FILTER (EFA != local_block) AS given_differs,
    count(*) FILTER ({trading_block("delivery_start")} != local_block) AS utc_differs
FROM clocked GROUP BY ALL
"""

WEEK_OVER_WEEK_TOTALS_SQL = f"""
WITH {ORDERS_CTE},
weeks AS (
    SELECT product, date_trunc('week', delivery_start) AS monday, count(*) AS order_count,
        coalesce(sum(volume), 0) AS volume_sum
    FROM archived WHERE delivery_start IS NOT NULL GROUP BY ALL)
SELECT this.product, isoyear(this.monday)::INTEGER AS iso_year, week(this.monday)::INTEGER AS "week",
    this.order_count, this.volume_sum, earlier.volume_sum AS previous_volume,
    sum(this.volume_sum) OVER (PARTITION BY this.product, iso_year ORDER BY this.monday) AS year_to_date
FROM weeks this LEFT JOIN weeks earlier
    ON this.product IS NOT DISTINCT FROM earlier.product AND earlier.monday = this.monday - INTERVAL 7 DAY
"""

ORDER_VOLUME_CUBE_SQL = f"""
WITH {ORDERS_CTE}
SELECT grouping(delivery_month, product, EFA)::INTEGER AS rolled_up, delivery_month, product, EFA,
    count(*) AS order_count, count(DISTINCT Portfolio) AS portfolio_count, sum(volume) AS volume_sum
FROM (SELECT strftime(delivery_start, '%Y-%m') AS delivery_month, product,
          {trading_block("delivery_start")} AS EFA, Portfolio, volume
      FROM archived WHERE delivery_start IS NOT NULL)
GROUP BY CUBE (delivery_month, product, EFA) HAVING count(*) > 0
"""

ROLLING_MEDIAN_BY_PORTFOLIO_SQL = f"""
WITH {ORDERS_CTE}
SELECT *,
    median(executed_volume) OVER (PARTITION BY Portfolio ORDER BY delivery_start {SIX_HOUR_FRAME})
        AS rolling_median
FROM (SELECT Portfolio, delivery_start, sum({truncate_to_int("volume")})::BIGINT AS executed_volume
      FROM archived WHERE delivery_start IS NOT NULL GROUP BY ALL)
"""
