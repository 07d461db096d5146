-- Period revenue, distinct customers and invoices per division.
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
),
g AS (
  SELECT CASE WHEN class_code IN ('TS', 'TSFG') THEN 'TS'
            WHEN class_code IN ('BH', 'BHFG') THEN 'BH'
            WHEN class_code IN ('CH', 'CHFG') THEN 'CH'
            WHEN class_code = 'KB' THEN 'KB'
            WHEN class_code = 'RE' THEN 'RE'
            WHEN class_code IN ('NB', 'NBFG') THEN 'NB'
            WHEN class_code = 'FB' THEN 'FB'
            ELSE 'Other' END AS division_name,
         CAST(coalesce(sum(extended_amount) FILTER (WHERE create_date >= mtd_start AND create_date < mtd_end), 0) AS DECIMAL(38,4)) AS revenue_mtd,
         CAST(coalesce(sum(extended_amount) FILTER (WHERE create_date >= y_start AND create_date < y_end), 0) AS DECIMAL(38,4)) AS revenue_ytd,
         CAST(coalesce(sum(extended_amount) FILTER (WHERE create_date >= ly_start AND create_date < y_start), 0) AS DECIMAL(38,4)) AS revenue_last_year,
         CAST(coalesce(sum(extended_amount) FILTER (WHERE create_date >= ly_start AND create_date < sply_end), 0) AS DECIMAL(38,4)) AS revenue_same_period_ly,
         count(DISTINCT customer_id) AS customer_count,
         count(DISTINCT invoice_id) AS invoice_count
  FROM cl, p GROUP BY 1
)
SELECT division_name, CASE division_name WHEN 'TS' THEN 'Temperature Sensors' WHEN 'BH' THEN 'Band Heaters'
            WHEN 'CH' THEN 'Cartridge Heaters' WHEN 'KB' THEN 'Knuckle Band'
            WHEN 'RE' THEN 'Resale' WHEN 'NB' THEN 'Nozzle Band' WHEN 'FB' THEN 'SOTAMB'
            ELSE 'Other' END AS division_label, revenue_mtd, revenue_ytd, revenue_last_year,
       revenue_same_period_ly, customer_count, invoice_count
FROM g
ORDER BY list_position(['TS', 'BH', 'CH', 'KB', 'RE', 'NB', 'FB', 'Other'], division_name)
