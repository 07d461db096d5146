-- Revenue invoices marked with the five calendar periods of the report time.
WITH p AS (
  SELECT date_trunc('month', $AS_OF) AS mtd_start,
         date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS mtd_end,
         date_trunc('year', $AS_OF) AS y_start,
         date_trunc('year', $AS_OF) + INTERVAL 1 YEAR AS y_end,
         date_trunc('year', $AS_OF) - INTERVAL 1 YEAR AS ly_start,
         date_trunc('month', $AS_OF) - INTERVAL 1 YEAR + INTERVAL 1 MONTH AS sply_end
)
SELECT invoice_id, customer_id, create_date, total_amount,
       coalesce(create_date >= mtd_start AND create_date < mtd_end, false) AS in_mtd,
       coalesce(create_date >= y_start AND create_date < y_end, false) AS in_ytd,
       coalesce(create_date >= ly_start AND create_date < y_start, false) AS in_last_year,
       coalesce(create_date >= ly_start AND create_date < sply_end, false) AS in_same_period_ly,
       coalesce(create_date >= ly_start, false) AS in_since_last_year
FROM invoice, p
WHERE status IN (2, 5) AND is_credit = false
