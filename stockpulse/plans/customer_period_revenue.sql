-- Uncapped period revenue per customer.
WITH p AS (
  SELECT date_trunc('month', $AS_OF) AS mtd_start,
         date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS mtd_end,
         date_trunc('year', $AS_OF) AS y_start,
         date_trunc('year', $AS_OF) + INTERVAL 1 YEAR AS y_end,
         date_trunc('year', $AS_OF) - INTERVAL 1 YEAR AS ly_start,
         date_trunc('month', $AS_OF) - INTERVAL 1 YEAR + INTERVAL 1 MONTH AS sply_end
)
SELECT customer_id,
       CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= mtd_start AND create_date < mtd_end), 0) AS DECIMAL(38,4)) AS revenue_mtd,
       CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= y_start AND create_date < y_end), 0) AS DECIMAL(38,4)) AS revenue_ytd,
       CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= ly_start AND create_date < y_start), 0) AS DECIMAL(38,4)) AS revenue_last_year,
       CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= ly_start AND create_date < sply_end), 0) AS DECIMAL(38,4)) AS revenue_same_period_ly,
       count(*) FILTER (WHERE create_date >= y_start AND create_date < y_end) AS invoices_ytd
FROM invoice, p
WHERE status IN (2, 5) AND is_credit = false AND customer_id IS NOT NULL
  AND create_date >= ly_start AND create_date < y_end
GROUP BY customer_id
