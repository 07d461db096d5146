-- Open sales-order value per division and order-age band.
WITH o AS (
  SELECT l.item_id, s.order_date, l.extended_amount - l.shipped_amount AS unshipped
  FROM sales_order_line l JOIN sales_order s ON s.sales_order_id = l.sales_order_id
  WHERE s.status = 2 AND l.line_status = 2
),
ic AS (
  SELECT i.item_id, c.class_code FROM item i JOIN item_class c ON c.class_id = i.class_id
),
x AS (
  SELECT CASE WHEN ic.item_id IS NULL THEN 'Unknown' ELSE
           CASE WHEN class_code IN ('TS', 'TSFG') THEN 'TS'
                WHEN class_code IN ('BH', 'BHFG') THEN 'BH'
                WHEN class_code IN ('CH', 'CHFG') THEN 'CH'
                WHEN class_code = 'KB' THEN 'KB'
                WHEN class_code = 'RE' THEN 'RE'
                WHEN class_code IN ('NB', 'NBFG') THEN 'NB'
                WHEN class_code = 'FB' THEN 'FB'
                ELSE 'Other' END END AS division_name,
         date_diff('day', CAST(o.order_date AS DATE), CAST($AS_OF AS DATE)) AS age_days,
         unshipped
  FROM o LEFT JOIN ic ON ic.item_id = o.item_id
)
SELECT division_name,
       CASE WHEN age_days < 0 THEN 'future' WHEN age_days <= 30 THEN '0-30'
            WHEN age_days <= 90 THEN '31-90' WHEN age_days <= 365 THEN '91-365'
            ELSE '366+' END AS age_band,
       count(*) AS line_count, CAST(sum(unshipped) AS DECIMAL(38,4)) AS open_value
FROM x GROUP BY 1, 2
