-- Stock per item and day from open purchase orders and work orders.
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
got AS (
  SELECT purchase_order_id, sum(quantity_received) AS q
  FROM (SELECT DISTINCT ON (receipt_id) * FROM purchase_receipt) GROUP BY 1
),
wo AS (SELECT DISTINCT ON (work_order_id) * FROM work_order ORDER BY work_order_id, modified_at DESC),
moves AS (
  SELECT o.item_id, CAST(o.order_date AS DATE) + CAST(coalesce(sp.lead_time, 14) AS INTEGER) AS due,
         o.quantity_ordered - coalesce(g.q, 0) AS incoming, 0 AS outgoing
  FROM purchase_order o JOIN sp ON sp.item_id = o.item_id
  LEFT JOIN got g ON g.purchase_order_id = o.purchase_order_id
  WHERE o.status = 2 AND o.quantity_ordered - coalesce(g.q, 0) > 0
  UNION ALL
  SELECT item_id, CAST(due_date AS DATE), 0, quantity_required FROM wo WHERE status = 2 AND quantity_required > 0
),
days AS (
  SELECT item_id, greatest(due, CAST($AS_OF AS DATE)) AS day, sum(incoming) AS incoming, sum(outgoing) AS outgoing
  FROM moves WHERE due IS NOT NULL GROUP BY 1, 2
)
SELECT *, projected_quantity < 0 AS is_short
FROM (
  SELECT d.item_id, d.day, d.incoming AS incoming_quantity, d.outgoing AS outgoing_quantity,
         sp.quantity_on_hand + sum(incoming - outgoing) OVER (PARTITION BY d.item_id ORDER BY d.day) AS projected_quantity
  FROM days d JOIN sp ON sp.item_id = d.item_id
  WHERE sp.quantity_on_hand IS NOT NULL
)
