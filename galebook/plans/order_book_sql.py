"""DuckDB SQL equivalents of the order book reports."""

from string import ascii_lowercase, ascii_uppercase

from galebook.sources.views_sql import ORDERS_CTE

MERIT_ORDER_CURVE_SQL = f"""
WITH {ORDERS_CTE},
points AS (
    SELECT product, delivery_start, unnest([P1, P2, P3, P4]) AS price, unnest([V1, V2, V3, V4]) AS mw
    FROM archived WHERE delivery_start IS NOT NULL)
SELECT *, sum(offered_mw) OVER (PARTITION BY product, delivery_start ORDER BY price) AS cumulative_mw
FROM (SELECT product, delivery_start, price, count(*) AS point_count, sum(mw) AS offered_mw
      FROM points WHERE price IS NOT NULL AND mw > 0 GROUP BY ALL)
"""

TOP_MEMBERS_SQL = f"""
WITH {ORDERS_CTE},
members AS (
    SELECT product, date_trunc('week', delivery_start)::DATE AS week_start,
        lower(trim(MemberName, ' ')) AS member, sum(volume) AS volume_sum
    FROM archived WHERE delivery_start IS NOT NULL AND volume > 0 AND member != '' GROUP BY ALL)
SELECT product, week_start, row_number() OVER (market ORDER BY volume_sum DESC, member)::INTEGER AS member_rank,
    member, volume_sum, volume_sum / sum(volume_sum) OVER market AS share
FROM members WINDOW market AS (PARTITION BY product, week_start) QUALIFY member_rank <= 5
"""

ORDER_TEXT_SEARCH_SQL = rf"""
WITH tokens AS (
    SELECT record_id, OrderID,
        translate(unnest(regexp_extract_all(full_text, '[\p{{L}}\p{{Nd}}]+')),
            '{ascii_uppercase}', '{ascii_lowercase}') AS token
    FROM (SELECT DISTINCT * FROM order_records))
SELECT record_id, OrderID, count(*)::INTEGER AS hits
FROM tokens WHERE token IN ('storm', 'curtailment') GROUP BY ALL HAVING count(DISTINCT token) = 2
"""

LINKED_ORDER_GROUPS_SQL = """
WITH RECURSIVE traded AS (SELECT DISTINCT OrderID, TradeID FROM order_records WHERE OrderID != ''),
links AS (
    SELECT one.OrderID AS source, other.OrderID AS target
    FROM traded one JOIN traded other USING (TradeID) WHERE TradeID != ''),
reachable AS (
    SELECT OrderID, OrderID AS reached FROM traded
    UNION SELECT OrderID, target FROM reachable JOIN links ON source = reached)
SELECT OrderID, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY OrderID
"""

MARGINAL_PRICES_SQL = f"""
WITH {ORDERS_CTE},
points AS (
    SELECT product, delivery_start, [P1, P2, P3, P4][point] AS price, [V1, V2, V3, V4][point] AS offered,
        volume - list_sum([0, V1, V2, V3][:point]) AS remaining
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS point FROM archived)
    WHERE delivery_start IS NOT NULL AND volume IS NOT NULL)
SELECT product, delivery_start, sum(offered) AS offered_mw, sum(filled) AS filled_mw, sum(filled * price) AS bid_value,
    max(price) FILTER (remaining > 0) AS marginal_price, min(price) FILTER (remaining <= 0) AS next_price
FROM (SELECT *, greatest(least(remaining, offered), 0) AS filled FROM points WHERE offered > 0 AND price IS NOT NULL)
GROUP BY ALL
"""

PEAK_COMMITMENTS_SQL = f"""
WITH {ORDERS_CTE},
sold AS (SELECT * FROM archived WHERE volume > 0 AND delivery_end > delivery_start),
levels AS (
    SELECT moments.Portfolio, peak_at, coalesce(sum(try_cast(volume AS DECIMAL(28, 6))), 0) AS mw,
        count(*) FILTER (volume < 1e22) AS order_count
    FROM (SELECT DISTINCT Portfolio, delivery_start AS peak_at FROM sold) moments
    JOIN sold ON sold.Portfolio IS NOT DISTINCT FROM moments.Portfolio
        AND delivery_start <= peak_at AND peak_at < delivery_end
    GROUP BY ALL)
SELECT Portfolio, peak_at, mw::DOUBLE AS peak_mw, order_count,
    (SELECT count(*) FROM sold WHERE sold.Portfolio IS NOT DISTINCT FROM levels.Portfolio AND volume >= 1e22)
        AS oversized_orders
FROM levels QUALIFY row_number() OVER (PARTITION BY Portfolio ORDER BY mw DESC, peak_at) = 1
"""
