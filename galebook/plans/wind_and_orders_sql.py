"""DuckDB SQL for the analyses of orders against the wind forecast."""

from galebook.sources.views_sql import (
    FORECAST_CTE,
    NATIONAL_CTE,
    ORDERS_CTE,
    UPDATES_CTE,
)

FORECAST_KNOWN_AT_ENTRY_SQL = f"""
WITH {ORDERS_CTE}, {UPDATES_CTE}
SELECT record_id, update_id, received_at AS known_at, latest AS forecast_mw
FROM archived LEFT JOIN (SELECT * FROM updates WHERE latest IS NOT NULL)
    ON slot = delivery_start AND received_at <= entered_at
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at DESC, update_id DESC) = 1
"""

WIND_OVER_DELIVERY_WINDOW_SQL = f"""
WITH {FORECAST_CTE}, {ORDERS_CTE},
wind AS (SELECT slot, avg(initial) AS mw FROM forecast GROUP BY slot)
SELECT record_id, count(mw) AS time_count, avg(mw) AS mean_mw, min(mw) AS min_mw, max(mw) AS max_mw
FROM archived LEFT JOIN wind ON slot >= delivery_start AND slot < delivery_end
WHERE delivery_end > delivery_start GROUP BY record_id
"""

COMMITTED_VOLUME_SQL = f"""
WITH {NATIONAL_CTE}, {ORDERS_CTE},
grid AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, min(slot) + INTERVAL 29 MINUTE), max(slot),
        INTERVAL 30 MINUTE)) AS slot
    FROM national)
SELECT product, slot, count(*) AS active_orders, sum(volume) AS committed_mw
FROM archived JOIN grid ON delivery_start <= slot AND slot < delivery_end
WHERE volume > 0 GROUP BY ALL
"""

WIND_VOLUME_CORRELATION_SQL = f"""
WITH {NATIONAL_CTE}, {ORDERS_CTE},
points AS (
    SELECT product, slot, initial AS x, avg(volume) AS y
    FROM archived JOIN national ON slot = delivery_start
    WHERE initial IS NOT NULL AND volume IS NOT NULL GROUP BY ALL)
SELECT product, point_count, if(defined, pearson, NULL) AS pearson, if(defined, slope, NULL) AS slope
FROM (SELECT product, count(*) AS point_count, corr(y, x) AS pearson, regr_slope(y, x) AS slope,
          count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y) AS defined
      FROM points GROUP BY product)
"""

PRICE_BY_WIND_BAND_SQL = f"""
WITH {NATIONAL_CTE}, {ORDERS_CTE}
SELECT product, (floor(initial / 2000) * 2000)::BIGINT AS band_mw, count(*) AS order_count,
    avg((volume > 0)::INTEGER) AS executed_share,
    sum(P1 * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS weighted_price,
    median(P1) FILTER (volume > 0) AS median_price
FROM archived JOIN national ON slot = delivery_start
WHERE P1 IS NOT NULL AND volume >= 0 AND initial IS NOT NULL GROUP BY ALL
"""
