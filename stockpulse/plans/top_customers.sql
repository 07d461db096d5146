-- The 50 customers with the most revenue this year.
WITH p AS (
  SELECT date_trunc('month', $AS_OF) AS mtd_start,
         date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS mtd_end,
         date_trunc('year', $AS_OF) AS y_start,
         date_trunc('year', $AS_OF) + INTERVAL 1 YEAR AS y_end,
         date_trunc('year', $AS_OF) - INTERVAL 1 YEAR AS ly_start,
         date_trunc('month', $AS_OF) - INTERVAL 1 YEAR + INTERVAL 1 MONTH AS sply_end
),
g AS (
  SELECT customer_id,
         CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= mtd_start AND create_date < mtd_end), 0) AS DECIMAL(38,4)) AS revenue_mtd,
         CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= y_start AND create_date < y_end), 0) AS DECIMAL(38,4)) AS revenue_ytd,
         CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= ly_start AND create_date < y_start), 0) AS DECIMAL(38,4)) AS revenue_last_year,
         count(DISTINCT invoice_id) FILTER (WHERE create_date >= y_start AND create_date < y_end) AS invoices_ytd,
         max(create_date) AS last_invoice_date
  FROM invoice, p
  WHERE status IN (2, 5) AND is_credit = false AND create_date >= ly_start
  GROUP BY customer_id
)
SELECT g.customer_id, p2.customer_name, p2.short_name, revenue_mtd, revenue_ytd, revenue_last_year,
       invoices_ytd, last_invoice_date,
       CAST(date_diff('day', CAST(last_invoice_date AS DATE), CAST($AS_OF AS DATE)) AS INTEGER) AS days_since_last_order
FROM g JOIN party p2 ON p2.customer_id = g.customer_id
ORDER BY revenue_ytd DESC, g.customer_id
LIMIT 50
