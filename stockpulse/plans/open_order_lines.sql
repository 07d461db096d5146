-- Open lines of open sales orders with their unshipped value.
SELECT l.sales_order_line_id, l.sales_order_id, s.customer_id, l.item_id, l.extended_amount,
       l.shipped_amount, CAST(l.extended_amount - l.shipped_amount AS DECIMAL(19,4)) AS unshipped_amount
FROM sales_order_line l JOIN sales_order s ON s.sales_order_id = l.sales_order_id
WHERE s.status = 2 AND l.line_status = 2
