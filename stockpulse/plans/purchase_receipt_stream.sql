-- Every purchase order with what was received and what is still to come.
WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM purchase_receipt),
sums AS (
  SELECT purchase_order_id, sum(quantity_received) AS received, count(*) AS n, max(received_at) AS last
  FROM r GROUP BY 1
)
SELECT o.purchase_order_id, item_id, status, quantity_ordered,
       CAST(coalesce(received, 0) AS DECIMAL(38,4)) AS received_quantity, coalesce(n, 0) AS receipt_count,
       last AS last_received_at,
       CAST(greatest(quantity_ordered - coalesce(received, 0), 0) AS DECIMAL(38,4)) AS outstanding_quantity
FROM purchase_order o LEFT JOIN sums s ON s.purchase_order_id = o.purchase_order_id
