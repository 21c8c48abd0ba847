"""DuckDB SQL for parsing and validating landing files."""

from galebook.schemas import FEED_COLUMNS, ORDER_FIELDS, RAW_ORDER_TYPES
from galebook.sources.views_sql import decimal_number

_CSV_RECORDS = r"""regexp_extract_all(body, '(?:"[^"]*"|[^\r\n]|\r[^\n])+')"""
_CSV_COLUMNS = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(FEED_COLUMNS, 1)
)

FORECAST_ROWS_SQL = f"""
WITH records AS (
    SELECT file_id, unnest({_CSV_RECORDS}[2:]) AS record FROM landing_files WHERE file_format = 'csv'),
split AS (
    SELECT file_id,
        [if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
         FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM records)
SELECT file_id, {_CSV_COLUMNS} FROM split
"""

_ELEMENTS_CTE = """
elements AS (
    SELECT file_id, received_at, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.result.records[*]') AS records
          FROM landing_files WHERE file_format = 'json'))"""
_JSON_COLUMNS = ", ".join(
    f"try_cast(record ->> '{name}' AS {data_type.simpleString()}) AS {name}"
    for name, data_type in RAW_ORDER_TYPES.items()
)

ORDER_ROWS_SQL = f"""
WITH {_ELEMENTS_CTE}
SELECT * REPLACE ({decimal_number("ExecutedVolume")} AS ExecutedVolume)
FROM (SELECT file_id, record_no::INTEGER AS record_no, {_JSON_COLUMNS} FROM elements)
"""

AUDITED_FILES_SQL = f"""
WITH checked AS (
    SELECT *,
        CASE WHEN coalesce(file_format, '') NOT IN ('csv', 'json') THEN 'bad_format'
             WHEN body IS NULL THEN 'missing'
             WHEN body = '' THEN 'empty'
             WHEN file_format = 'csv' THEN 'ok'
             WHEN json_type(if(json_valid(body), body, NULL)) = 'OBJECT' THEN 'ok'
             ELSE 'malformed' END AS status
    FROM landing_files)
SELECT file_id, status,
    CASE WHEN status != 'ok' THEN NULL
         WHEN file_format = 'csv' THEN len({_CSV_RECORDS}[2:])
         ELSE coalesce(json_array_length(body, '$.result.records'), 0)::BIGINT END AS record_count,
    if(status = 'ok', nullif(min(file_id) OVER (PARTITION BY status, body), file_id), NULL) AS copy_of
FROM checked
"""

FIELD_CENSUS_SQL = f"""
WITH {_ELEMENTS_CTE},
members AS (
    SELECT file_id, received_at, record_no, unnest(json_keys(record)) AS field_name,
        json_type(unnest(json_extract(record, '$.*'))) AS kind
    FROM elements WHERE json_type(record) = 'OBJECT')
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(DISTINCT (file_id, record_no)) AS record_count, count(DISTINCT file_id) AS file_count,
    min(received_at) AS first_seen, max(received_at) AS last_seen,
    field_name IN {ORDER_FIELDS} AS declared
FROM members GROUP BY ALL
"""
