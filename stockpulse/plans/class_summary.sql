-- Parts, stock value and problem counts per (class code, class name).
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
flags AS (
  SELECT sp.*,
         coalesce(quantity_on_hand <= 0 AND reorder_point > 0, false) AS is_stockout,
         coalesce(maximum_quantity_on_hand > 0
                  AND quantity_on_hand > maximum_quantity_on_hand, false) AS is_overstock,
         coalesce(quantity_on_hand > 0
                  AND (last_transaction_date IS NULL
                       OR last_transaction_date < $AS_OF - INTERVAL 90 DAY), false) AS is_slow_mover,
         CAST(date_diff('day', CAST(last_transaction_date AS DATE), CAST($AS_OF AS DATE)) AS INTEGER)
           AS days_since_last_transaction
  FROM sp
)
SELECT class_code, class_name, count(*) AS total_parts,
       CAST(sum(inventory_value) AS DECIMAL(38,8)) AS total_inventory_value,
       count(*) FILTER (WHERE is_stockout) AS stockout_count,
       count(*) FILTER (WHERE is_overstock) AS overstock_count,
       count(*) FILTER (WHERE is_slow_mover) AS slow_mover_count
FROM flags
GROUP BY class_code, class_name
ORDER BY class_code, class_name
