-- Current state of every work order: its row with the latest modified_at.
SELECT work_order_id, item_id, status, quantity_required, due_date, modified_at
FROM work_order
QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY modified_at DESC) = 1
