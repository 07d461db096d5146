-- Up to 100 customers whose last invoice is 60 days to two years old.
WITH p AS (
  SELECT date_trunc('month', $AS_OF) AS mtd_start,
         date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS mtd_end,
         date_trunc('year', $AS_OF) AS y_start,
         date_trunc('year', $AS_OF) + INTERVAL 1 YEAR AS y_end,
         date_trunc('year', $AS_OF) - INTERVAL 1 YEAR AS ly_start,
         date_trunc('month', $AS_OF) - INTERVAL 1 YEAR + INTERVAL 1 MONTH AS sply_end
),
g AS (
  SELECT customer_id, max(create_date) AS last_invoice_date,
         CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= ly_start AND create_date < y_start), 0) AS DECIMAL(38,4)) AS revenue_last_year,
         count(DISTINCT invoice_id) AS total_invoices_ly
  FROM invoice, p
  WHERE status IN (2, 5) AND is_credit = false
  GROUP BY customer_id
  HAVING max(create_date) < $AS_OF - INTERVAL 60 DAY
     AND max(create_date) >= $AS_OF - INTERVAL 2 YEAR
)
SELECT g.customer_id, p2.customer_name, p2.short_name, last_invoice_date,
       CAST(date_diff('day', CAST(last_invoice_date AS DATE), CAST($AS_OF AS DATE)) AS INTEGER) AS days_since_last_order,
       revenue_last_year, total_invoices_ly
FROM g JOIN party p2 ON p2.customer_id = g.customer_id
ORDER BY revenue_last_year DESC, g.customer_id
LIMIT 100
