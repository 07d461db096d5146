-- Open current work orders per item by due-date horizon.
WITH cur AS (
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
SELECT item_id, open_count, near_term_quantity, due_30d, due_31_90d, due_beyond_90d,
       earliest_due, latest_due
FROM hor
