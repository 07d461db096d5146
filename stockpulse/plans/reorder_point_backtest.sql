-- Past stockouts per item, and those its recommended reorder point would have prevented.
WITH sp AS (
  SELECT i.item_id, i.part_number, i.description, c.class_code, c.class_name,
         v.quantity_on_hand, v.quantity_demand, v.quantity_work_in_process,
         v.quantity_ordered, v.quantity_on_dock, v.average_cost, v.standard_cost,
         v.last_transaction_date, v.last_sell_date, v.last_sell_price,
         i.reorder_point, i.maximum_quantity_on_hand, i.minimum_quantity_order,
         i.lead_time, i.estimated_annual_usage,
         CAST(CAST(v.quantity_on_hand AS DECIMAL(38,4)) * NULLIF(v.average_cost, 0)
              AS DECIMAL(38,8)) AS inventory_value,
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
  WHERE i.inventoriable AND NOT i.on_hold
    AND c.class_code IS NOT NULL
    AND NOT starts_with(upper(c.class_code), 'C-')
    AND NOT starts_with(upper(c.class_code), 'X-')
),
tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
parts AS (
  SELECT item_id, quantity_on_hand AS q, CAST(coalesce(lead_time, 14) AS INTEGER) AS lt FROM sp WHERE quantity_on_hand IS NOT NULL
),
moves AS (SELECT item_id, transaction_date AS moved, quantity FROM tx),
days AS (
  SELECT p.*, d.day,
         q - (SELECT coalesce(sum(quantity), 0) FROM moves m WHERE m.item_id = p.item_id AND moved >= d.day) AS before,
         q - (SELECT coalesce(sum(quantity), 0) FROM moves m WHERE m.item_id = p.item_id
                                                             AND moved >= d.day + INTERVAL 1 DAY) AS after
  FROM parts p JOIN (SELECT DISTINCT item_id, date_trunc('day', moved) AS day FROM moves) d ON d.item_id = p.item_id
  WHERE d.day + INTERVAL 1 DAY <= $AS_OF
),
tests AS (
  SELECT *, day - to_days(lt) AS test FROM days WHERE before > 0 AND after <= 0
),
judged AS (
  SELECT item_id,
         q - (SELECT coalesce(sum(quantity), 0) FROM moves m WHERE m.item_id = t.item_id AND moved >= test) AS stock,
         round((SELECT coalesce(sum(-quantity), 0) FROM moves m WHERE m.item_id = t.item_id AND quantity < 0
                AND moved >= test - INTERVAL 90 DAY AND moved < test) * lt * 1.5 / 90.0) AS point
  FROM tests t
  WHERE test >= (SELECT min(transaction_date) FROM inventory_transaction) + INTERVAL 90 DAY
)
SELECT item_id, count(*) AS stockout_count, count(*) FILTER (stock <= point) AS prevented_count,
       count(*) FILTER (stock <= point) / count(*) AS prevented_share
FROM judged GROUP BY item_id
