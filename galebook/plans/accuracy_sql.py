"""DuckDB reference queries for the forecast accuracy reports."""

from galebook.schemas import LATEST_PUBLISHED
from galebook.sources.views_sql import (
    NATIONAL_CTE,
    SERIES_CTE,
    UPDATES_CTE,
    feed_time,
    trading_block,
)

ERROR_BY_BLOCK_SQL = f"""
WITH {SERIES_CTE}
SELECT site_id, {trading_block("slot")} AS EFA, count(*) AS slot_count,
    avg(initial - outturn) AS initial_bias, avg(abs(initial - outturn)) AS initial_mae,
    sqrt(avg(pow(initial - outturn, 2))) AS initial_rmse,
    avg(latest - outturn) AS latest_bias, avg(abs(latest - outturn)) AS latest_mae,
    sqrt(avg(pow(latest - outturn, 2))) AS latest_rmse
FROM series WHERE initial + latest + outturn IS NOT NULL GROUP BY ALL
"""

ERROR_BY_LEAD_TIME_SQL = f"""
WITH {NATIONAL_CTE}, {UPDATES_CTE},
scored AS (
    SELECT date_diff('minute', {feed_time(LATEST_PUBLISHED)}, slot) AS lead_minutes,
        updates.latest - national.outturn AS miss
    FROM updates JOIN national USING (slot))
SELECT (lead_minutes // 360 * 6)::INTEGER AS lead_hours, count(*) AS issue_count, avg(miss) AS bias,
    avg(abs(miss)) AS mae, median(abs(miss)) AS median_abs_error
FROM scored WHERE lead_minutes > 0 AND miss IS NOT NULL GROUP BY ALL
"""

LARGEST_WIND_RAMPS_SQL = f"""
WITH {SERIES_CTE},
ramps AS (
    SELECT later.site_id, later.slot, later.outturn - earlier.outturn AS change_mw,
        later.latest - earlier.latest AS forecast_change_mw, if(change_mw > 0, 'up', 'down') AS direction
    FROM series later JOIN series earlier
        ON later.site_id = earlier.site_id AND later.slot = earlier.slot + INTERVAL 1 HOUR
    WHERE change_mw != 0)
SELECT site_id, direction,
    row_number() OVER (PARTITION BY site_id, direction ORDER BY abs(change_mw) DESC, slot)::INTEGER AS ramp_rank,
    slot, change_mw, forecast_change_mw
FROM ramps QUALIFY ramp_rank <= 10
"""

LOW_WIND_SPELLS_SQL = f"""
WITH {SERIES_CTE},
low AS (
    SELECT * FROM series WHERE outturn IS NOT NULL AND minute(slot) IN (0, 30)
    QUALIFY outturn < avg(outturn) OVER (PARTITION BY site_id) / 2)
SELECT site_id, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slot_count, avg(outturn) AS mean_mw
FROM (SELECT *, epoch(slot) / 1800 - row_number() OVER (PARTITION BY site_id ORDER BY slot) AS spell FROM low)
GROUP BY site_id, spell HAVING count(*) >= 12
"""

FORECAST_REVISIONS_SQL = f"""
WITH {UPDATES_CTE},
changes AS (
    SELECT slot, latest, row_number() OVER issues AS turn, latest - lag(latest) OVER issues AS step
    FROM updates WHERE latest IS NOT NULL
    WINDOW issues AS (PARTITION BY slot ORDER BY received_at, update_id)
    QUALIFY step IS DISTINCT FROM 0)
SELECT slot, count(step) AS revision_count, count(*) FILTER (sign(step) != sign(step_before)) AS reversal_count,
    arg_min(latest, turn) AS first_mw, arg_max(latest, turn) AS last_mw, coalesce(sum(abs(step)), 0) AS path_mw
FROM (SELECT *, lag(step) OVER (PARTITION BY slot ORDER BY turn) AS step_before FROM changes) GROUP BY slot
"""
