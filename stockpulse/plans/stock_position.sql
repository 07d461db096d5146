-- Active items of reportable classes with their stock and class.
SELECT i.item_id, i.part_number, i.description, c.class_code, c.class_name,
       v.quantity_on_hand, v.quantity_demand, v.quantity_work_in_process,
       v.quantity_ordered, v.quantity_on_dock, v.average_cost, v.standard_cost,
       v.last_transaction_date, v.last_sell_date, v.last_sell_price,
       i.reorder_point, i.maximum_quantity_on_hand, i.minimum_quantity_order,
       i.lead_time, i.estimated_annual_usage,
       CAST(CAST(v.quantity_on_hand AS DECIMAL(38,4)) * NULLIF(v.average_cost, 0)
            AS DECIMAL(38,8)) AS inventory_value
FROM item i
JOIN item_inventory v ON v.inventory_id = i.inventory_id
JOIN item_class c ON c.class_id = i.class_id
WHERE i.inventoriable AND NOT i.on_hold
  AND c.class_code IS NOT NULL
  AND NOT starts_with(upper(c.class_code), 'C-')
  AND NOT starts_with(upper(c.class_code), 'X-')
