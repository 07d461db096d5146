-- Parts above their maximum by value of the excess, at most 300.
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
x AS (
  SELECT sp.*, quantity_on_hand - maximum_quantity_on_hand AS excess_qty,
         CAST(CAST(quantity_on_hand - maximum_quantity_on_hand AS DECIMAL(38,4)) * average_cost
              AS DECIMAL(38,8)) AS excess_value
  FROM sp
  WHERE maximum_quantity_on_hand > 0 AND quantity_on_hand > maximum_quantity_on_hand
)
SELECT item_id, part_number, description, class_code, class_name, quantity_on_hand,
       quantity_demand, maximum_quantity_on_hand, reorder_point, average_cost,
       CAST(excess_qty AS DECIMAL(19,4)) AS excess_qty, excess_value,
       last_transaction_date, lead_time, division_name,
       CASE WHEN starts_with(class_code, 'C-') OR starts_with(class_code, 'X-') THEN class_name
            ELSE CASE division_name WHEN 'TS' THEN 'Temperature Sensors'
                                    WHEN 'BH' THEN 'Band Heaters'
                                    WHEN 'CH' THEN 'Cartridge Heaters'
                                    WHEN 'KB' THEN 'Knuckle Band'
                                    WHEN 'RE' THEN 'Resale'
                                    WHEN 'NB' THEN 'Nozzle Band'
                                    WHEN 'FB' THEN 'SOTAMB'
                                    ELSE 'Other' END END AS division_label
FROM x
ORDER BY excess_value DESC NULLS LAST, item_id
LIMIT 300
