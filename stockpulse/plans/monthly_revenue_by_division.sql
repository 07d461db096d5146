-- Line revenue, invoices and lines per calendar month and division.
WITH cl AS (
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
SELECT CAST(date_trunc('month', create_date) AS DATE) AS month_start, CASE WHEN class_code IN ('TS', 'TSFG') THEN 'TS'
            WHEN class_code IN ('BH', 'BHFG') THEN 'BH'
            WHEN class_code IN ('CH', 'CHFG') THEN 'CH'
            WHEN class_code = 'KB' THEN 'KB'
            WHEN class_code = 'RE' THEN 'RE'
            WHEN class_code IN ('NB', 'NBFG') THEN 'NB'
            WHEN class_code = 'FB' THEN 'FB'
            ELSE 'Other' END AS division_name,
       CAST(coalesce(sum(extended_amount), 0) AS DECIMAL(38,4)) AS revenue,
       count(DISTINCT invoice_id) AS invoice_count, count(*) AS line_count
FROM cl
WHERE create_date IS NOT NULL
GROUP BY 1, 2
