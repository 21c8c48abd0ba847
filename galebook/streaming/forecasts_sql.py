"""DuckDB SQL equivalents of the forecast streams' final results."""

from galebook.schemas import SLOT
from galebook.sources.views_sql import (
    SERIES_CTE,
    SIX_HOUR_FRAME,
    trading_block,
    typed_feed,
)

CLEAN_FORECASTS_SQL = f"""
SELECT site_id, slot, {trading_block("slot")} AS EFA, initial, latest, outturn
FROM {typed_feed("(SELECT * EXCLUDE (row_id, received_at) FROM site_forecast_raw)")}
WHERE {SLOT} IS NOT NULL
"""

SITE_MEDIANS_SQL = f"""
WITH {SERIES_CTE}
SELECT site_id, slot, median(initial) OVER frame AS median_initial, median(outturn) OVER frame AS median_outturn
FROM series WINDOW frame AS (PARTITION BY site_id ORDER BY slot {SIX_HOUR_FRAME})
"""
