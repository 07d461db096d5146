-- Unshipped value of open sales orders per customer, largest first.
WITH o AS (
  SELECT s.customer_id, l.sales_order_id, l.extended_amount - l.shipped_amount AS unshipped
  FROM sales_order_line l JOIN sales_order s ON s.sales_order_id = l.sales_order_id
  WHERE s.status = 2 AND l.line_status = 2
),
g AS (
  SELECT customer_id, count(*) AS open_line_count, count(DISTINCT sales_order_id) AS open_order_count,
         CAST(sum(unshipped) AS DECIMAL(38,4)) AS open_order_value
  FROM o GROUP BY customer_id
)
SELECT g.customer_id, p.customer_name, open_line_count, open_order_count, open_order_value
FROM g LEFT JOIN party p ON p.customer_id = g.customer_id
ORDER BY open_order_value DESC NULLS LAST, g.customer_id NULLS FIRST
