-- January-to-this-month revenue per customer against the same months last year.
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
         CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= y_start AND create_date < mtd_end), 0) AS DECIMAL(38,4)) AS revenue_this_period,
         CAST(coalesce(sum(total_amount) FILTER (WHERE create_date >= ly_start AND create_date < sply_end), 0) AS DECIMAL(38,4)) AS revenue_same_period_ly
  FROM invoice, p
  WHERE status IN (2, 5) AND is_credit = false AND customer_id IS NOT NULL
    AND ((create_date >= y_start AND create_date < mtd_end)
         OR (create_date >= ly_start AND create_date < sply_end))
  GROUP BY customer_id
)
SELECT g.customer_id, p2.customer_name, revenue_this_period, revenue_same_period_ly,
       CAST(revenue_this_period - revenue_same_period_ly AS DECIMAL(38,4)) AS change,
       CASE WHEN revenue_same_period_ly > 0
            THEN CAST(revenue_this_period AS DOUBLE) / CAST(revenue_same_period_ly AS DOUBLE) - 1 END AS change_ratio
FROM g LEFT JOIN party p2 ON p2.customer_id = g.customer_id
