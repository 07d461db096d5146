-- Open work orders and required quantity per division and due-date horizon.
WITH cur AS (
  SELECT * FROM work_order
  QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY modified_at DESC) = 1
),
open_wo AS (SELECT * FROM cur WHERE status = 2)
SELECT CASE WHEN c.class_code IN ('TS', 'TSFG') THEN 'TS'
            WHEN c.class_code IN ('BH', 'BHFG') THEN 'BH'
            WHEN c.class_code IN ('CH', 'CHFG') THEN 'CH'
            WHEN c.class_code = 'KB' THEN 'KB'
            WHEN c.class_code = 'RE' THEN 'RE'
            WHEN c.class_code IN ('NB', 'NBFG') THEN 'NB'
            WHEN c.class_code = 'FB' THEN 'FB'
            ELSE 'Other' END AS division_name,
       CASE WHEN w.due_date IS NULL THEN 'no_due_date'
            WHEN w.due_date <= $AS_OF + INTERVAL 30 DAY THEN 'due_30d'
            WHEN w.due_date <= $AS_OF + INTERVAL 90 DAY THEN 'due_31_90d'
            ELSE 'beyond_90d' END AS horizon,
       count(*) AS order_count,
       CAST(coalesce(sum(w.quantity_required), 0) AS DECIMAL(38,4)) AS quantity
FROM open_wo w
JOIN item i ON i.item_id = w.item_id
JOIN item_class c ON c.class_id = i.class_id
GROUP BY 1, 2
