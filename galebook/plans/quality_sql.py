"""DuckDB SQL for the data quality reports."""

from galebook.schemas import INITIAL, LATEST
from galebook.sources.views_sql import (
    NATIONAL_CTE,
    ORDERS_CTE,
    SERIES_CTE,
    decimal_number,
    typed_feed,
)

QUARANTINE_REASONS_SQL = f"""
WITH {ORDERS_CTE}
SELECT record_id, 'no_start' AS reason FROM archived WHERE delivery_start IS NULL
UNION ALL SELECT record_id, 'off_grid' FROM archived WHERE epoch_us(delivery_start) % 1800000000 != 0
UNION ALL SELECT record_id, 'bad_end' FROM archived WHERE delivery_end IS NULL OR delivery_end <= delivery_start
UNION ALL SELECT record_id, 'late_entry' FROM archived WHERE entered_at > delivery_start
UNION ALL SELECT record_id, 'no_volume' FROM archived WHERE volume IS NULL
UNION ALL SELECT record_id, 'negative_volume' FROM archived WHERE volume < 0
"""

RESUBMITTED_ORDERS_SQL = f"""
SELECT OrderID, OrderPeriodID, count(*) AS row_count, count(DISTINCT record_id) AS id_count,
    min(record_id) AS first_id, max(record_id) AS last_id,
    count(DISTINCT {decimal_number("ExecutedVolume")}) > 1 AS volume_conflict
FROM order_records WHERE OrderID IS NOT NULL AND OrderPeriodID IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

FORECAST_VALUE_AUDIT_SQL = f"""
WITH raw AS (
    SELECT *, count(*) OVER (PARTITION BY site_id) AS site_rows FROM (SELECT DISTINCT * FROM site_forecast_raw)),
texts AS (
    SELECT site_id, site_rows, 'initial' AS measure, {INITIAL} AS text FROM raw
    UNION ALL SELECT site_id, site_rows, 'latest', {LATEST} FROM raw)
SELECT site_id, measure,
    CASE WHEN text IS NULL THEN 'absent'
         WHEN NOT regexp_matches(text, '[0-9]') THEN 'no_digits'
         WHEN regexp_full_match(text, '[0-9]+') THEN 'plain'
         WHEN regexp_matches(text, '[.-][0-9]|[0-9][eE][0-9]') THEN 'distorted'
         ELSE 'decorated' END AS kind,
    count(*) AS value_count, count(*) / max(site_rows) AS share, min(text) AS example
FROM texts GROUP BY ALL
"""

FORECAST_GAP_RUNS_SQL = f"""
WITH {SERIES_CTE},
measured AS (
    SELECT site_id, slot, measure, mw,
        count(mw) OVER (PARTITION BY site_id, measure ORDER BY slot) AS known_before,
        count(mw) OVER (PARTITION BY site_id, measure) AS known
    FROM series UNPIVOT INCLUDE NULLS (mw FOR measure IN (initial, latest, outturn)))
SELECT site_id, measure, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS row_count,
    CASE WHEN known = 0 THEN 'all' WHEN known_before = 0 THEN 'leading'
         WHEN known_before = known THEN 'trailing' ELSE 'inner' END AS kind
FROM measured WHERE mw IS NULL GROUP BY site_id, measure, known_before, known
"""

JOIN_COVERAGE_SQL = f"""
WITH {NATIONAL_CTE}, {ORDERS_CTE}
SELECT coalesce(slot, delivery_start)::DATE AS delivery_date,
    count(DISTINCT slot) AS forecast_times,
    count(*) FILTER (record_id IS NULL) AS idle_times,
    count(record_id) AS order_count,
    count(*) FILTER (slot IS NULL) AS unmatched_orders,
    coalesce(sum(volume) FILTER (slot IS NULL), 0) AS unmatched_volume,
    coalesce(sum(row_count) FILTER (record_id IS NOT NULL), 0)::BIGINT AS joined_rows
FROM national FULL JOIN archived ON slot = delivery_start GROUP BY ALL
"""

FEED_PUNCTUALITY_SQL = f"""
WITH slots AS (
    SELECT site_id, slot, date_sub('second', slot, min(received_at)) AS delay, count(DISTINCT outturn) AS variants
    FROM {typed_feed("site_forecast_raw")} WHERE slot IS NOT NULL AND outturn IS NOT NULL GROUP BY site_id, slot)
SELECT site_id, slot::DATE AS slot_date, count(*) AS slot_count, count(*) FILTER (delay > 7200) AS late_count,
    count(*) FILTER (variants > 1) AS corrected_count, median(delay) AS median_delay_seconds,
    max(delay) AS max_delay_seconds
FROM slots GROUP BY ALL
"""
