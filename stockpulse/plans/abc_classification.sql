-- A, B, C classes by cumulative share of 365-day usage value.
WITH sp AS (
  SELECT i.item_id, i.part_number, i.description, c.class_code, c.class_name,
         v.quantity_on_hand, v.quantity_demand, v.quantity_work_in_process,
         v.quantity_ordered, v.quantity_on_dock, v.average_cost, v.standard_cost,
         v.last_transaction_date, v.last_sell_date, v.last_sell_price,
         i.reorder_point, i.maximum_quantity_on_hand, i.minimum_quantity_order,
         i.lead_time, i.estimated_annual_usage,
         CAST(CAST(v.quantity_on_hand AS DECIMAL(38,4)) * NULLIF(v.average_cost, 0)
              AS DECIMAL(38,8)) AS inventory_value,
         CASE WHEN c.class_code IN ('TS', 'TSFG') THEN 'TS'
              WHEN c.class_code IN ('BH', 'BHFG') THEN 'BH'
              WHEN c.class_code IN ('CH', 'CHFG') THEN 'CH'
              WHEN c.class_code = 'KB' THEN 'KB'
              WHEN c.class_code = 'RE' THEN 'RE'
              WHEN c.class_code IN ('NB', 'NBFG') THEN 'NB'
              WHEN c.class_code = 'FB' THEN 'FB'
              ELSE 'Other' END AS division_name
  FROM item i
  JOIN item_inventory v ON v.inventory_id = i.inventory_id
  JOIN item_class c ON c.class_id = i.class_id
  WHERE i.inventoriable AND NOT i.on_hold
    AND c.class_code IS NOT NULL
    AND NOT starts_with(upper(c.class_code), 'C-')
    AND NOT starts_with(upper(c.class_code), 'X-')
),
tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
used AS (
  SELECT item_id, CAST(sum(-quantity) AS DECIMAL(38,4)) AS units_consumed
  FROM tx
  WHERE quantity < 0 AND transaction_date >= $AS_OF - INTERVAL 365 DAY AND item_id IS NOT NULL
  GROUP BY item_id
),
v AS (
  SELECT sp.item_id,
         CAST(CASE WHEN sp.average_cost IS NULL OR sp.average_cost = 0 OR u.units_consumed IS NULL THEN 0
                   ELSE u.units_consumed * sp.average_cost END AS DECIMAL(38,8)) AS usage_value
  FROM sp LEFT JOIN used u ON u.item_id = sp.item_id
),
r AS (
  SELECT item_id, usage_value,
         row_number() OVER (ORDER BY usage_value DESC, item_id) AS rank,
         sum(usage_value) OVER (ORDER BY usage_value DESC, item_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(usage_value) OVER () AS total
  FROM v
)
SELECT item_id, usage_value, rank,
       CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN usage_value = 0 THEN 'C'
            WHEN cum - usage_value < total * 0.80 THEN 'A'
            WHEN cum - usage_value < total * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r
