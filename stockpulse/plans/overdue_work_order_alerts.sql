-- The first version of each work order that was open past its due date.
WITH v AS (
  SELECT DISTINCT ON (work_order_id, modified_at) * FROM work_order WHERE modified_at <= $AS_OF
),
held AS (
  SELECT *, coalesce(lead(modified_at) OVER (PARTITION BY work_order_id ORDER BY modified_at), $AS_OF) AS until FROM v
),
late AS (
  SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY modified_at) AS n
  FROM held WHERE status = 2 AND due_date < until
)
SELECT work_order_id, item_id, due_date, quantity_required, greatest(due_date, modified_at) AS overdue_since
FROM late WHERE n = 1
