-- Items with demand: stock net of near-term work orders, orders by horizon.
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
hor AS (
  SELECT item_id, count(*) AS open_count,
         CAST(coalesce(sum(quantity_required) FILTER (WHERE due_date <= $AS_OF + INTERVAL 30 DAY), 0)
              AS DECIMAL(38,4)) AS near_term_quantity,
         count(*) FILTER (WHERE due_date <= $AS_OF + INTERVAL 30 DAY) AS due_30d,
         count(*) FILTER (WHERE due_date > $AS_OF + INTERVAL 30 DAY
                          AND due_date <= $AS_OF + INTERVAL 90 DAY) AS due_31_90d,
         count(*) FILTER (WHERE due_date > $AS_OF + INTERVAL 90 DAY) AS due_beyond_90d,
         min(due_date) AS earliest_due, max(due_date) AS latest_due
  FROM open_wo GROUP BY item_id
)
SELECT sp.item_id, part_number, description, class_code, class_name, quantity_on_hand,
       quantity_demand, quantity_work_in_process, quantity_ordered, quantity_on_dock,
       average_cost, inventory_value, quantity_on_hand AS true_qoh,
       CAST(quantity_on_hand - coalesce(h.near_term_quantity, 0) AS DECIMAL(38,4)) AS near_term_adjusted_qoh,
       coalesce(h.due_30d, 0) AS wos_due_in_30d,
       coalesce(h.due_31_90d, 0) AS wos_due_31_to_90d,
       coalesce(h.due_beyond_90d, 0) AS wos_beyond_90d,
       h.earliest_due AS earliest_wo_due, h.latest_due AS latest_wo_due,
       last_transaction_date, lead_time, reorder_point, division_name,
       CASE WHEN starts_with(class_code, 'C-') OR starts_with(class_code, 'X-') THEN class_name
            ELSE CASE division_name WHEN 'TS' THEN 'Temperature Sensors'
                                    WHEN 'BH' THEN 'Band Heaters'
                                    WHEN 'CH' THEN 'Cartridge Heaters'
                                    WHEN 'KB' THEN 'Knuckle Band'
                                    WHEN 'RE' THEN 'Resale'
                                    WHEN 'NB' THEN 'Nozzle Band'
                                    WHEN 'FB' THEN 'SOTAMB'
                                    ELSE 'Other' END END AS division_label
FROM sp LEFT JOIN hor h ON h.item_id = sp.item_id
WHERE quantity_demand > 0
ORDER BY inventory_value DESC NULLS LAST, sp.item_id
