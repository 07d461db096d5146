-- Stock value per division at average and standard cost.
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
)
SELECT division_name, count(*) AS item_count,
       CAST(coalesce(sum(CASE WHEN average_cost <> 0 AND quantity_on_hand IS NOT NULL
                              THEN CAST(quantity_on_hand AS DECIMAL(38,4)) * average_cost END), 0)
            AS DECIMAL(38,8)) AS value_at_average_cost,
       CAST(coalesce(sum(CASE WHEN standard_cost <> 0 AND quantity_on_hand IS NOT NULL
                              THEN CAST(quantity_on_hand AS DECIMAL(38,4)) * standard_cost END), 0)
            AS DECIMAL(38,8)) AS value_at_standard_cost,
       count(*) FILTER (WHERE average_cost IS NULL OR average_cost = 0) AS unknown_cost_count,
       count(*) FILTER (WHERE quantity_on_hand < 0) AS negative_stock_count
FROM sp
GROUP BY division_name
