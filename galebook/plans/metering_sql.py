"""DuckDB SQL equivalents of the metering jobs."""

from galebook.sources.views_sql import (
    READINGS_CTE,
    SERIES_CTE,
    SIX_HOUR_FRAME,
    interpolate_and_forward_fill,
)

INTERPOLATED_READINGS_SQL = f"""
WITH {READINGS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY read_at, reading_id) AS position FROM readings)
SELECT reading_id, site_id, read_at, mw AS power_mw, power_mw IS NULL AND mw IS NOT NULL AS was_filled
FROM (SELECT *, {interpolate_and_forward_fill("power_mw", "PARTITION BY site_id ORDER BY position")} AS mw FROM numbered)
"""

ROLLING_MEDIAN_READINGS_SQL = f"""
WITH {READINGS_CTE}
SELECT reading_id, site_id, read_at,
    count(power_mw) OVER frame AS value_count, median(power_mw) OVER frame AS median_mw
FROM readings WINDOW frame AS (PARTITION BY site_id ORDER BY read_at {SIX_HOUR_FRAME})
"""

METER_RECONCILIATION_SQL = f"""
WITH {READINGS_CTE}, {SERIES_CTE},
metered AS (
    SELECT site_id, time_bucket(INTERVAL 30 MINUTE, read_at) AS slot, avg(power_mw) AS mw
    FROM readings WHERE power_mw IS NOT NULL GROUP BY ALL),
reported AS (SELECT site_id, slot, outturn FROM series WHERE outturn IS NOT NULL AND minute(slot) IN (0, 30))
SELECT site_id, slot::DATE AS reading_date, count(mw + outturn) AS both_count,
    count(*) FILTER (outturn IS NULL) AS meter_only, count(*) FILTER (mw IS NULL) AS feed_only,
    sum(mw / 2) FILTER (outturn IS NOT NULL) AS metered_mwh,
    sum(outturn / 2) FILTER (mw IS NOT NULL) AS reported_mwh
FROM metered FULL JOIN reported USING (site_id, slot) GROUP BY ALL
"""
