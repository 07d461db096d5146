-- One row of period revenue, invoice and customer counts and open order value.
WITH p AS (
  SELECT date_trunc('month', $AS_OF) AS mtd_start,
         date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS mtd_end,
         date_trunc('year', $AS_OF) AS y_start,
         date_trunc('year', $AS_OF) + INTERVAL 1 YEAR AS y_end,
         date_trunc('year', $AS_OF) - INTERVAL 1 YEAR AS ly_start,
         date_trunc('month', $AS_OF) - INTERVAL 1 YEAR + INTERVAL 1 MONTH AS sply_end
),
h AS (
  SELECT sum(CASE WHEN is_credit = false AND create_date >= mtd_start AND create_date < mtd_end
                  THEN total_amount ELSE 0 END) AS revenue_mtd,
         sum(CASE WHEN is_credit = false AND create_date >= y_start AND create_date < y_end
                  THEN total_amount ELSE 0 END) AS revenue_ytd,
         sum(CASE WHEN is_credit = false AND create_date >= ly_start AND create_date < y_start
                  THEN total_amount ELSE 0 END) AS revenue_last_year,
         sum(CASE WHEN is_credit = false AND create_date >= ly_start AND create_date < sply_end
                  THEN total_amount ELSE 0 END) AS revenue_same_period_ly,
         sum(CASE WHEN is_credit = false AND create_date >= y_start AND create_date < y_end
                  THEN 1 ELSE 0 END) AS invoice_count_ytd,
         count(DISTINCT CASE WHEN is_credit = false AND create_date >= y_start AND create_date < y_end
                             THEN customer_id END) AS unique_customers_ytd
  FROM invoice, p
  WHERE status IN (2, 5)
),
o AS (
  SELECT sum(l.extended_amount - l.shipped_amount) AS open_order_value
  FROM sales_order_line l JOIN sales_order s ON s.sales_order_id = l.sales_order_id
  WHERE s.status = 2 AND l.line_status = 2
)
SELECT CAST(revenue_mtd AS DECIMAL(38,4)) AS revenue_mtd,
       CAST(revenue_ytd AS DECIMAL(38,4)) AS revenue_ytd,
       CAST(revenue_last_year AS DECIMAL(38,4)) AS revenue_last_year,
       CAST(revenue_same_period_ly AS DECIMAL(38,4)) AS revenue_same_period_ly,
       CAST(open_order_value AS DECIMAL(38,4)) AS open_order_value,
       CAST(invoice_count_ytd AS BIGINT) AS invoice_count_ytd,
       CAST(unique_customers_ytd AS BIGINT) AS unique_customers_ytd
FROM h, o
