"""DuckDB SQL implementations of the forecast calibrations that have an exact solution."""

from galebook.sources.views_sql import SERIES_CTE

SMOOTHED_BIAS_SQL = f"""
WITH RECURSIVE {SERIES_CTE},
points AS MATERIALIZED (
    SELECT site_id, slot, latest, latest - outturn AS miss,
        row_number() OVER (PARTITION BY site_id ORDER BY slot) AS position
    FROM series WHERE miss IS NOT NULL),
smoothed AS (
    SELECT site_id, slot, position, miss AS bias, NULL::DOUBLE AS corrected_mw FROM points WHERE position = 1
    UNION ALL
    SELECT points.site_id, points.slot, points.position, bias * 15 / 16 + miss / 16, latest - bias
    FROM smoothed JOIN points ON points.site_id = smoothed.site_id AND points.position = smoothed.position + 1)
SELECT site_id, slot, bias, corrected_mw FROM smoothed
"""

WALK_FORWARD_SQL = f"""
WITH {SERIES_CTE},
points AS (SELECT site_id, slot::DATE AS test_date, latest AS x, outturn AS y FROM series WHERE x + y IS NOT NULL),
lines AS (
    SELECT tested.site_id, tested.test_date, count(*) AS train_count,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM (SELECT DISTINCT site_id, test_date FROM points) tested
    JOIN points ON points.site_id = tested.site_id AND tested.test_date - points.test_date BETWEEN 1 AND 7
    GROUP BY ALL HAVING count(*) >= 48 AND count(DISTINCT x) > 1)
SELECT site_id, test_date, train_count, count(*) AS test_count, slope, intercept,
    avg(abs(y - intercept - slope * x)) AS model_mae, avg(abs(y - x)) AS raw_mae
FROM lines JOIN points USING (site_id, test_date) GROUP BY ALL
"""
