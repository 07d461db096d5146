-- Month-end stock units and value per division, rebuilt from current stock
-- and the movements dated after each month end.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
sp AS (
  SELECT i.item_id, v.quantity_on_hand, v.average_cost,
         CASE WHEN c.class_code IN ('TS', 'TSFG') THEN 'TS'
              WHEN c.class_code IN ('BH', 'BHFG') THEN 'BH'
              WHEN c.class_code IN ('CH', 'CHFG') THEN 'CH'
              WHEN c.class_code = 'KB' THEN 'KB'
              WHEN c.class_code = 'RE' THEN 'RE'
              WHEN c.class_code IN ('NB', 'NBFG') THEN 'NB'
              WHEN c.class_code = 'FB' THEN 'FB'
              ELSE 'Other' END AS division_name
  FROM item i
  JOIN item_inventory v ON v.inventory_id = i.inventory_id
  JOIN item_class c ON c.class_id = i.class_id
  WHERE i.inventoriable AND NOT i.on_hold AND c.class_code IS NOT NULL
    AND NOT starts_with(upper(c.class_code), 'C-') AND NOT starts_with(upper(c.class_code), 'X-')
    AND v.quantity_on_hand IS NOT NULL
),
bounds AS (
  SELECT CAST(min(date_trunc('month', transaction_date)) AS DATE) AS first_month,
         CAST(date_trunc('month', $AS_OF) - INTERVAL 1 MONTH AS DATE) AS last_month
  FROM tx WHERE item_id IS NOT NULL AND transaction_date IS NOT NULL
),
months AS (
  SELECT CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS m
  FROM bounds
),
pos AS (
  SELECT sp.item_id, sp.division_name, sp.average_cost, months.m,
         sp.quantity_on_hand - coalesce((
           SELECT sum(quantity) FROM tx
           WHERE tx.item_id = sp.item_id
             AND tx.transaction_date >= CAST(months.m + INTERVAL 1 MONTH AS TIMESTAMP)), 0) AS on_hand
  FROM sp, months
)
SELECT last_day(m) AS month_end, division_name, count(*) AS item_count,
       CAST(sum(on_hand) AS DECIMAL(38,4)) AS on_hand_units,
       CAST(coalesce(sum(CASE WHEN average_cost <> 0 THEN CAST(on_hand AS DECIMAL(38,4)) * average_cost END), 0)
            AS DECIMAL(38,8)) AS stock_value
FROM pos
GROUP BY 1, 2
