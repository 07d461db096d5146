-- Stock on hand traced back to its receipt days, first in first out.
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
days AS (
  SELECT item_id, CAST(transaction_date AS DATE) AS day, sum(quantity) AS received
  FROM tx WHERE quantity > 0 AND transaction_date <= $AS_OF GROUP BY ALL
),
dated AS (
  SELECT s.item_id, d.day, s.average_cost,
         least(d.received, s.quantity_on_hand - coalesce(sum(d.received) OVER (
           PARTITION BY s.item_id ORDER BY d.day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS remaining
  FROM sp s JOIN days d ON d.item_id = s.item_id WHERE s.quantity_on_hand > 0
),
undated AS (
  SELECT s.item_id, CAST(NULL AS DATE) AS day, s.average_cost,
         s.quantity_on_hand - coalesce((SELECT sum(received) FROM days d WHERE d.item_id = s.item_id), 0) AS remaining
  FROM sp s WHERE s.quantity_on_hand > 0
),
layers AS (SELECT * FROM dated UNION ALL SELECT * FROM undated)
SELECT item_id, day AS received_day, CAST(remaining AS DECIMAL(38,4)) AS remaining_quantity,
       CAST(date_diff('day', day, CAST($AS_OF AS DATE)) AS INTEGER) AS age_days,
       CAST(CAST(remaining AS DECIMAL(19,4)) * nullif(average_cost, 0) AS DECIMAL(38,8)) AS layer_value
FROM layers WHERE remaining > 0
