-- Stock shared out among the open current work orders of each item by due date.
WITH cur AS (
  SELECT * FROM work_order
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY modified_at DESC) = 1
),
o AS (
  SELECT c.work_order_id, c.item_id, c.due_date, greatest(coalesce(c.quantity_required, 0), 0) AS need,
         greatest(coalesce(v.quantity_on_hand, 0), 0) AS stock
  FROM cur c LEFT JOIN item i ON i.item_id = c.item_id
  LEFT JOIN item_inventory v ON v.inventory_id = i.inventory_id
  WHERE c.status = 2
),
q AS (
  SELECT *, coalesce(sum(need) OVER (PARTITION BY item_id ORDER BY due_date NULLS LAST, work_order_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
  FROM o
),
a AS (SELECT *, least(need, greatest(stock - ahead, 0)) AS given FROM q)
SELECT work_order_id, item_id, due_date, CAST(need AS DECIMAL(18,4)) AS quantity_required,
       CAST(given AS DECIMAL(38,4)) AS allocated_quantity, CAST(need - given AS DECIMAL(38,4)) AS short_quantity,
       CASE WHEN need = given THEN 'covered' WHEN given > 0 THEN 'partial' ELSE 'short' END AS supply_status
FROM a
