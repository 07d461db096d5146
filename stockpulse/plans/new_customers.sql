-- Customers whose first revenue invoice falls in the current year.
WITH p AS (
  SELECT date_trunc('month', $AS_OF) AS mtd_start,
         date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS mtd_end,
         date_trunc('year', $AS_OF) AS y_start,
         date_trunc('year', $AS_OF) + INTERVAL 1 YEAR AS y_end,
         date_trunc('year', $AS_OF) - INTERVAL 1 YEAR AS ly_start,
         date_trunc('month', $AS_OF) - INTERVAL 1 YEAR + INTERVAL 1 MONTH AS sply_end
),
g AS (
  SELECT customer_id, min(create_date) AS first_invoice_date,
         CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= y_start AND create_date < y_end), 0) AS DECIMAL(38,4)) AS revenue_ytd,
         count(*) FILTER (WHERE create_date >= y_start AND create_date < y_end) AS invoice_count
  FROM invoice, p
  WHERE status IN (2, 5) AND is_credit = false AND customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT g.customer_id, p2.customer_name, first_invoice_date, revenue_ytd, invoice_count
FROM g JOIN party p2 ON p2.customer_id = g.customer_id, p
WHERE first_invoice_date >= y_start AND first_invoice_date < y_end
