-- Units consumed per item in the 90 days before the report time, and per day.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
used AS (
  SELECT item_id, CAST(sum(-quantity) AS DECIMAL(38,4)) AS units_consumed, count(*) AS movement_count
  FROM tx
  WHERE quantity < 0 AND transaction_date >= $AS_OF - INTERVAL 90 DAY AND item_id IS NOT NULL
  GROUP BY item_id
)
SELECT item_id, units_consumed, movement_count, CAST(units_consumed AS DOUBLE) / 90 AS daily_velocity
FROM used
