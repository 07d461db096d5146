-- Open work-order quantity due per item and Monday-started week.
WITH cur AS (
  SELECT * FROM work_order
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY modified_at DESC) = 1
),
open_wo AS (SELECT * FROM cur WHERE status = 2)
SELECT item_id, CAST(date_trunc('week', due_date) AS DATE) AS week_start, count(*) AS order_count,
       CAST(coalesce(sum(quantity_required), 0) AS DECIMAL(38,4)) AS open_quantity
FROM open_wo
WHERE due_date IS NOT NULL
GROUP BY 1, 2
