-- Exponentially smoothed weekly outbound units per item (alpha 0.3), by recursion.
WITH RECURSIVE
tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
w AS (
  SELECT item_id, CAST(date_trunc('week', transaction_date) AS DATE) AS wk, sum(-quantity) AS units
  FROM tx WHERE quantity < 0 AND item_id IS NOT NULL GROUP BY 1, 2
),
f AS (SELECT item_id, min(wk) AS first_wk FROM w GROUP BY 1),
l AS (SELECT max(wk) AS last_wk FROM w),
g AS (
  SELECT item_id, first_wk,
         CAST(unnest(generate_series(first_wk, last_wk, INTERVAL 7 DAY)) AS DATE) AS wk
  FROM f, l
),
u AS (
  SELECT g.item_id, g.wk, CAST(date_diff('day', g.first_wk, g.wk) / 7 AS INTEGER) AS k,
         coalesce(w.units, 0) AS units
  FROM g LEFT JOIN w ON w.item_id = g.item_id AND w.wk = g.wk
),
s(item_id, k, wk, units, smoothed) AS (
  SELECT item_id, k, wk, units, CAST(units AS DOUBLE) FROM u WHERE k = 0
  UNION ALL
  SELECT u.item_id, u.k, u.wk, u.units, 0.3 * CAST(u.units AS DOUBLE) + 0.7 * s.smoothed
  FROM s JOIN u ON u.item_id = s.item_id AND u.k = s.k + 1
)
SELECT item_id, wk AS week_start, CAST(units AS DECIMAL(38,4)) AS units, smoothed FROM s
