-- Recorded demand against the quantity of open work orders per item.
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
cur AS (
  SELECT * FROM work_order
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY modified_at DESC) = 1
),
open_wo AS (SELECT * FROM cur WHERE status = 2),
w AS (
  SELECT item_id, count(*) AS n, coalesce(sum(quantity_required), 0) AS q
  FROM open_wo GROUP BY item_id
),
x AS (
  SELECT sp.item_id, sp.quantity_demand,
         CAST(coalesce(w.q, 0) AS DECIMAL(38,4)) AS open_wo_quantity,
         coalesce(w.n, 0) AS open_wo_count,
         CAST(sp.quantity_demand - coalesce(w.q, 0) AS DECIMAL(38,4)) AS difference
  FROM sp LEFT JOIN w ON w.item_id = sp.item_id
  WHERE sp.quantity_demand > 0 OR coalesce(w.n, 0) > 0
)
SELECT item_id, quantity_demand, open_wo_quantity, open_wo_count, difference,
       CASE WHEN open_wo_count = 0 THEN 'no_orders'
            WHEN quantity_demand IS NULL OR quantity_demand <= 0 THEN 'no_demand'
            WHEN difference = 0 THEN 'match'
            WHEN difference > 0 THEN 'demand_higher'
            ELSE 'demand_lower' END AS status
FROM x
