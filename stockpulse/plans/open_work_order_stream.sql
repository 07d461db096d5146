-- Open current work orders per item: count and quantity.
WITH cur AS (
  SELECT * FROM work_order
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY modified_at DESC) = 1
)
SELECT item_id, count(*) AS open_count,
       CAST(coalesce(sum(quantity_required), 0) AS DECIMAL(38,4)) AS open_quantity
FROM cur WHERE status = 2
GROUP BY 1
