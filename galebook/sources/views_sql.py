"""Typed input views in DuckDB SQL, as common table expressions for the ``*_sql`` modules.

This reference SQL is deliberately naive, using whole-series windows and explicit all-pairs joins. The
tests run it on small datasets to validate the Spark jobs, which compute the same results differently.
"""

from __future__ import annotations

from galebook.schemas import BID_COLUMNS, FEED_COLUMNS, INITIAL, LATEST, OUTTURN, SLOT

SIX_HOUR_FRAME = "RANGE BETWEEN INTERVAL '5:59:59.999999' PRECEDING AND CURRENT ROW"


def feed_time(expr: str) -> str:
    """Build SQL that parses a timestamp in the exact format ``dd/MM/yyyy HH:mm``."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d\d/\d\d/\d{{4}} \d\d:\d\d')
        THEN try_strptime({expr}, '%d/%m/%Y %H:%M') END"""


def iso_time(expr: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp and converts it to UTC."""
    time_pattern = r"([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?"
    offset = rf"regexp_extract({expr}, ':\d\d(?:\.\d+)?([+-]\d\d:\d\d)', 1)"
    return rf"""CASE WHEN regexp_full_match({expr}, ' *\d{{4}}-\d\d-\d\d{time_pattern} *')
        THEN try_cast(regexp_replace(trim({expr}), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(try_cast(ltrim(nullif({offset}, ''), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR) END"""


def decimal_number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN {finite_or_null(f"try_cast({expr} AS DOUBLE)")} END"""


def finite_or_null(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def truncate_to_int(expr: str) -> str:
    """Build SQL that truncates toward zero to a 32-bit integer, returning null on overflow."""
    return f"try_cast(trunc({expr}) AS INTEGER)"


def extract_digits(expr: str, float_type: str = "DOUBLE") -> str:
    """Build SQL that strips everything but ASCII digits and parses the result as a number."""
    return f"nullif(try_cast(regexp_replace({expr}, '[^0-9]', '', 'g') AS {float_type})::DOUBLE, 'inf')"


def trading_block(time_expr: str) -> str:
    """Build SQL for the four-hour trading block, numbered 1 to 6 starting at 23:00."""
    return f"((hour({time_expr}) + 1) % 24 // 4 + 1)::INTEGER"


def nearest_non_null(
    direction: str, value: str, non_null_expr: str, window_spec: str
) -> str:
    """Build SQL for ``value`` in the nearest row ``before`` or ``after`` this one where ``non_null_expr`` is not null."""
    window_function = {"before": "lag", "after": "lead"}[direction]
    return f"{window_function}(CASE WHEN {non_null_expr} IS NOT NULL THEN {value} END IGNORE NULLS) OVER ({window_spec})"


def interpolate_linear(value: str, position: str, window_spec: str) -> str:
    """Build SQL that linearly interpolates at ``position`` between the nearest non-null values on either side."""
    v0, v1 = (
        nearest_non_null(direction, value, value, window_spec)
        for direction in ("before", "after")
    )
    p0, p1 = (
        nearest_non_null(direction, position, value, window_spec)
        for direction in ("before", "after")
    )
    return f"{v0} + ({v1} - {v0}) * ({position} - {p0}) / ({p1} - {p0})"


def interpolate_and_forward_fill(value: str, window_spec: str) -> str:
    """Build SQL that interpolates ``value`` over the ``position`` column and forward-fills trailing nulls."""
    return f"coalesce({value}, {interpolate_linear(value, 'position', window_spec)}, {nearest_non_null('before', value, value, window_spec)})"


def typed_feed(table: str, float_type: str = "DOUBLE") -> str:
    """Build a subquery of distinct feed rows with parsed ``slot``, ``initial``, ``latest`` and ``outturn``."""
    return f"""(
    SELECT *, {feed_time(SLOT)} AS slot,
        {extract_digits(INITIAL, float_type)} AS initial, {extract_digits(LATEST, float_type)} AS latest,
        {truncate_to_int(decimal_number(OUTTURN))}::DOUBLE AS outturn
    FROM (SELECT DISTINCT * FROM {table}))"""


_RAW_SORT_ORDER = ", ".join(f"{name} NULLS FIRST" for name in FEED_COLUMNS)

FORECAST_CTE = f"""
unfilled AS (SELECT * FROM {typed_feed("forecast_raw", "FLOAT")} WHERE {SLOT} IS NOT NULL),
forecast AS (
    SELECT * EXCLUDE (position) REPLACE (
        {interpolate_and_forward_fill("initial", "ORDER BY position")} AS initial,
        {interpolate_and_forward_fill("latest", "ORDER BY position")} AS latest,
        {interpolate_and_forward_fill("outturn", "ORDER BY position")} AS outturn)
    FROM (SELECT *, row_number() OVER (ORDER BY slot, {_RAW_SORT_ORDER}) AS position
          FROM unfilled WHERE slot IS NOT NULL)
    UNION ALL
    SELECT * FROM unfilled WHERE slot IS NULL)"""

NATIONAL_CTE = f"""
national AS (
    SELECT slot, max(initial) AS initial, max(latest) AS latest, max(outturn) AS outturn, count(*) AS row_count
    FROM {typed_feed("forecast_raw")} WHERE slot IS NOT NULL GROUP BY slot)"""

UPDATES_CTE = f"""
updates AS (SELECT * FROM {typed_feed("forecast_updates")} WHERE slot IS NOT NULL)"""

SERIES_CTE = f"""
series AS (
    SELECT site_id, slot, initial, latest, outturn, row_id, received_at,
        count(*) OVER (PARTITION BY site_id, slot) AS version_count
    FROM {typed_feed("site_forecast_raw")}
    WHERE slot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, slot ORDER BY received_at DESC, row_id DESC) = 1)"""

ORDERS_CTE = f"""
archived AS (
    SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in ("EFA", *BID_COLUMNS))}),
        BiddingLevelName AS product,
        {iso_time("OrderEntryTime")} AS entered_at,
        {iso_time("DeliveryStart")} AS delivery_start,
        {iso_time("DeliveryEnd")} AS delivery_end,
        {decimal_number("ExecutedVolume")} AS volume
    FROM (SELECT DISTINCT * FROM order_records))"""

PAGE_RECORDS_CTE = """
page_records AS (
    SELECT record.*, fetched_at, page_id, list_position
    FROM (SELECT fetched_at, page_id, unnest(result.records) AS record,
              generate_subscripts(result.records, 1) AS list_position
          FROM order_pages))"""

READINGS_CTE = f"""
readings AS (
    SELECT DISTINCT * REPLACE ({finite_or_null("power_mw")} AS power_mw) FROM meter_readings WHERE read_at IS NOT NULL)"""
