"""DuckDB SQL for the per-site time series jobs."""

from galebook.schemas import FEED_COLUMNS, SLOT
from galebook.sources.views_sql import (
    SERIES_CTE,
    interpolate_and_forward_fill,
    nearest_non_null,
    interpolate_linear,
    trading_block,
    typed_feed,
)

_BY_POSITION = "PARTITION BY site_id ORDER BY position"
_BY_SLOT = "PARTITION BY site_id ORDER BY slot"

CLEAN_SITE_FORECASTS_SQL = f"""
WITH kept AS (
    SELECT row_id, site_id, slot, {trading_block("slot")} AS block, initial, latest, outturn
    FROM {typed_feed("site_forecast_raw")} WHERE {SLOT} IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY site_id, {", ".join(FEED_COLUMNS)}))
SELECT row_id, site_id, slot, block AS EFA,
    {interpolate_and_forward_fill("initial", _BY_POSITION)} AS initial,
    {interpolate_and_forward_fill("latest", _BY_POSITION)} AS latest,
    {interpolate_and_forward_fill("outturn", _BY_POSITION)} AS outturn
FROM (SELECT *, row_number() OVER ({_BY_SLOT}, row_id) AS position FROM kept WHERE slot IS NOT NULL)
UNION ALL
SELECT * FROM kept WHERE slot IS NULL
"""

REGULAR_SITE_GRID_SQL = f"""
WITH {SERIES_CTE},
grid AS (
    SELECT site_id, true AS on_grid,
        unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, min(slot) + INTERVAL 29 MINUTE), max(slot),
            INTERVAL 30 MINUTE)) AS slot
    FROM series GROUP BY site_id),
lined AS (
    SELECT *, {interpolate_linear("outturn", "epoch(slot)", _BY_SLOT)} AS line
    FROM grid FULL JOIN series USING (site_id, slot))
SELECT site_id, slot, coalesce(outturn, line) AS outturn,
    CASE WHEN outturn IS NOT NULL THEN 'reported' WHEN line IS NOT NULL THEN 'interpolated'
         ELSE 'unknown' END AS origin
FROM lined WHERE on_grid
"""

INTERPOLATION_BACKTEST_SQL = f"""
WITH {SERIES_CTE},
estimated AS (
    SELECT site_id, outturn,
        {interpolate_linear("outturn", "position", _BY_SLOT)} AS by_position,
        {interpolate_linear("outturn", "epoch(slot)", _BY_SLOT)} AS by_time,
        {nearest_non_null("before", "outturn", "outturn", _BY_SLOT)} AS carried
    FROM (SELECT *, row_number() OVER ({_BY_SLOT}) AS position FROM series))
SELECT site_id, count(*) AS tested, avg(abs(by_position - outturn)) AS mae_position,
    avg(abs(by_time - outturn)) AS mae_time, avg(abs(carried - outturn)) AS mae_carry
FROM estimated WHERE outturn IS NOT NULL AND by_position IS NOT NULL GROUP BY ALL
"""

FORECAST_FEATURES_SQL = f"""
WITH {SERIES_CTE}
SELECT site_id, slot, latest, outturn, {trading_block("slot")} AS EFA, week(slot)::INTEGER AS "week",
    max(outturn) OVER (site RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE PRECEDING)
        AS lag_30m,
    max(outturn) OVER (site RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS lag_1d,
    median(outturn) OVER (site RANGE INTERVAL 6 HOUR PRECEDING EXCLUDE CURRENT ROW) AS median_6h,
    avg(outturn) OVER (site RANGE INTERVAL 7 DAY PRECEDING EXCLUDE CURRENT ROW) AS mean_7d
FROM series WINDOW site AS ({_BY_SLOT})
"""

OUTTURN_SPIKES_SQL = f"""
WITH {SERIES_CTE}
SELECT site_id, slot, outturn, median(outturn) OVER frame AS local_median, mad(outturn) OVER frame AS local_mad
FROM series WHERE outturn IS NOT NULL
WINDOW frame AS ({_BY_SLOT} RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND INTERVAL 3 HOUR FOLLOWING)
QUALIFY count(*) OVER frame >= 5 AND abs(outturn - local_median) > 5 * greatest(local_mad, 1)
"""
