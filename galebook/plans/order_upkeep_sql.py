"""DuckDB SQL that rebuilds the final state of the incremental order tables from scratch."""

from galebook.schemas import ORDER_FIELDS
from galebook.sources.views_sql import (
    ORDERS_CTE,
    PAGE_RECORDS_CTE,
    decimal_number,
    iso_time,
)

_FIELDS = ", ".join(ORDER_FIELDS)
_SNAPSHOTS_CTE = f"""{PAGE_RECORDS_CTE},
sightings AS (
    SELECT *, struct_pack({_FIELDS}) AS content,
        row_number() OVER (PARTITION BY record_id ORDER BY fetched_at NULLS FIRST, page_id, list_position) AS turn,
        count(*) OVER (PARTITION BY record_id) AS turns
    FROM (SELECT * FROM order_records UNION BY NAME SELECT * FROM page_records WHERE record_id IS NOT NULL))"""

CURRENT_ORDERS_SQL = f"""
WITH {_SNAPSHOTS_CTE}
SELECT {_FIELDS},
    CASE WHEN original IS NULL THEN 'inserted' WHEN original IS DISTINCT FROM content THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM sightings
LEFT JOIN (SELECT record_id, content AS original FROM sightings WHERE page_id IS NULL) USING (record_id)
WHERE turn = turns
"""

ORDER_VERSIONS_SQL = f"""
WITH {_SNAPSHOTS_CTE},
openings AS (
    SELECT * FROM sightings
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY record_id ORDER BY turn))
SELECT record_id, row_number() OVER record::INTEGER AS version_no, fetched_at AS valid_from,
    lead(fetched_at) OVER record AS valid_to, lead(turn) OVER record IS NULL AS is_current,
    ExecutedVolume, TradeID
FROM openings WINDOW record AS (PARTITION BY record_id ORDER BY turn)
"""

DAILY_VOLUME_CHANGES_SQL = f"""
WITH {_SNAPSHOTS_CTE},
versions AS (
    SELECT ({iso_time("DeliveryStart")})::DATE AS delivery_date, {decimal_number("ExecutedVolume")} AS volume,
        page_id IS NULL AS is_archived, turn = turns AS is_last
    FROM sightings)
SELECT delivery_date,
    count(*) FILTER (is_archived) AS orders_before, count(*) FILTER (is_last) AS orders_after,
    coalesce(sum(volume) FILTER (is_archived), 0) AS volume_before,
    coalesce(sum(volume) FILTER (is_last), 0) AS volume_after
FROM versions WHERE delivery_date IS NOT NULL AND (is_archived OR is_last) GROUP BY ALL
"""

ARCHIVE_DAYS_SQL = f"""
WITH {ORDERS_CTE}
SELECT delivery_start::DATE AS delivery_date, count(*) AS row_count, min(record_id) AS first_id,
    max(record_id) AS last_id, sum(volume) AS volume
FROM archived GROUP BY ALL
"""
