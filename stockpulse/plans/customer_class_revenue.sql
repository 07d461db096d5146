-- Revenue per customer and class code, this year and last year.
WITH p AS (
  SELECT date_trunc('month', $AS_OF) AS mtd_start,
         date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS mtd_end,
         date_trunc('year', $AS_OF) AS y_start,
         date_trunc('year', $AS_OF) + INTERVAL 1 YEAR AS y_end,
         date_trunc('year', $AS_OF) - INTERVAL 1 YEAR AS ly_start,
         date_trunc('month', $AS_OF) - INTERVAL 1 YEAR + INTERVAL 1 MONTH AS sply_end
),
cl AS (
  SELECT l.invoice_line_id, l.invoice_id, l.item_id, l.extended_amount, c.class_code,
         h.customer_id, h.create_date
  FROM invoice_line l
  JOIN item i ON i.item_id = l.item_id
  JOIN item_class c ON c.class_id = i.class_id
  JOIN invoice h ON h.invoice_id = l.invoice_id
  WHERE h.status IN (2, 5) AND h.is_credit = false
    AND c.class_code IS NOT NULL
    AND NOT starts_with(upper(c.class_code), 'C-') AND NOT starts_with(upper(c.class_code), 'X-')
)
SELECT customer_id, class_code,
       CAST(coalesce(sum(extended_amount) FILTER (WHERE create_date >= y_start AND create_date < y_end), 0) AS DECIMAL(38,4)) AS revenue_ytd,
       CAST(coalesce(sum(extended_amount) FILTER (WHERE create_date >= ly_start AND create_date < y_start), 0) AS DECIMAL(38,4)) AS revenue_last_year,
       count(*) AS line_count
FROM cl, p
WHERE customer_id IS NOT NULL
GROUP BY customer_id, class_code
