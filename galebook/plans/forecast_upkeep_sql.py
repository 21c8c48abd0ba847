"""DuckDB SQL that recomputes the final state of the incremental forecast tables from scratch."""

from galebook.sources.views_sql import (
    NATIONAL_CTE,
    SERIES_CTE,
    SIX_HOUR_FRAME,
    UPDATES_CTE,
)

SITE_SERIES_SQL = f"WITH {SERIES_CTE} SELECT * FROM series"

_LATEST_VALUE_COLUMNS = ", ".join(
    f"last({name} ORDER BY received_at, update_id) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("initial", "latest", "outturn")
)

NATIONAL_SERIES_SQL = f"""
WITH {NATIONAL_CTE}, {UPDATES_CTE},
issued AS (
    SELECT slot, {_LATEST_VALUE_COLUMNS}, count(*) AS update_count, max(received_at) AS last_update_at
    FROM updates GROUP BY slot)
SELECT slot, coalesce(issued.initial, national.initial) AS initial,
    coalesce(issued.latest, national.latest) AS latest, coalesce(issued.outturn, national.outturn) AS outturn,
    coalesce(update_count, 0) AS update_count, last_update_at
FROM national FULL JOIN issued USING (slot)
"""

RESTATED_MEDIANS_SQL = f"""
WITH {NATIONAL_CTE}
SELECT slot, median(national.outturn) OVER frame AS old_median, median(merged.outturn) OVER frame AS new_median
FROM ({NATIONAL_SERIES_SQL}) merged LEFT JOIN national USING (slot)
WINDOW frame AS (ORDER BY slot {SIX_HOUR_FRAME})
QUALIFY old_median IS DISTINCT FROM new_median
"""
