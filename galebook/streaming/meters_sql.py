"""DuckDB SQL equivalents of the meter streams' final results."""

from galebook.sources.views_sql import (
    READINGS_CTE,
    nearest_non_null,
    interpolate_linear,
)

_IN_ORDER = "PARTITION BY site_id ORDER BY read_at, reading_id"

GAP_FILLS_SQL = f"""
WITH {READINGS_CTE},
lined AS (
    SELECT *, {interpolate_linear("power_mw", "position", _IN_ORDER)} AS line,
        {nearest_non_null("before", "reading_id", "power_mw", _IN_ORDER)} AS before_id,
        {nearest_non_null("after", "reading_id", "power_mw", _IN_ORDER)} AS after_id
    FROM (SELECT *, row_number() OVER ({_IN_ORDER}) AS position FROM readings))
SELECT reading_id, site_id, read_at, before_id, after_id, line AS power_mw
FROM lined WHERE power_mw IS NULL AND line IS NOT NULL
"""

HALF_HOUR_POWER_SQL = f"""
WITH {READINGS_CTE}
SELECT site_id, time_bucket(INTERVAL 30 MINUTE, read_at) AS slot, count(*) FILTER (late) AS late_count,
    count(power_mw) FILTER (NOT late) AS value_count,
    avg(power_mw) FILTER (NOT late) AS mean_mw, max(power_mw) FILTER (NOT late) AS max_mw
FROM (SELECT *, received_at > read_at + INTERVAL 2 HOUR AS late FROM readings) GROUP BY ALL
"""

METER_SILENCES_SQL = f"""
WITH {READINGS_CTE}
SELECT *, (epoch_us(silent_to) - epoch_us(silent_from)) // 1000000 AS seconds
FROM (SELECT site_id, read_at AS silent_from, lead(read_at) OVER ({_IN_ORDER}) AS silent_to
      FROM readings WHERE power_mw IS NOT NULL)
WHERE silent_to > silent_from + INTERVAL 30 MINUTE
"""
