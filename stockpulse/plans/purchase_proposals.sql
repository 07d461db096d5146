-- Items to buy now: stock and incoming goods below the recommended reorder point.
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
  SELECT item_id, CAST(sum(-quantity) AS DECIMAL(38,4)) AS units_consumed, count(*) AS movement_count
  FROM tx
  WHERE quantity < 0 AND transaction_date >= $AS_OF - INTERVAL 90 DAY AND item_id IS NOT NULL
  GROUP BY item_id
),
rop AS (
  SELECT sp.*, coalesce(u.units_consumed, 0) AS units,
         coalesce(sp.lead_time, 14) AS lt,
         coalesce(sp.reorder_point, 0) AS cur_rop,
         CAST(coalesce(u.units_consumed, 0) * coalesce(sp.lead_time, 14) * 1.5 AS DECIMAL(38,6)) AS numer,
         CAST(coalesce(u.units_consumed, 0) * coalesce(sp.lead_time, 14) * 0.5 AS DECIMAL(38,6)) AS safety,
         CAST(coalesce(sp.reorder_point, 0) * 90 AS DECIMAL(38,6)) AS scaled_cur
  FROM sp LEFT JOIN used u ON u.item_id = sp.item_id
),
rp AS (
  SELECT rop.*,
         reorder_point AS current_rop,
         CAST(lt AS INTEGER) AS lead_time_days,
         CAST(units AS DECIMAL(38,4)) AS units_consumed_90d,
         CAST(units AS DOUBLE) / 90 AS daily_velocity,
         CAST(round(numer / 90.0) AS BIGINT) AS recommended_rop,
         CAST(round(safety / 90.0) AS BIGINT) AS recommended_safety_stock,
         CAST(round((numer - scaled_cur) / 90.0) AS BIGINT) AS rop_gap,
         CASE WHEN cur_rop = 0 AND units > 0 THEN 'NOT_SET'
              WHEN numer > scaled_cur * 1.2 THEN 'TOO_LOW'
              WHEN numer < scaled_cur * 0.8 THEN 'TOO_HIGH'
              ELSE 'OK' END AS rop_status,
         abs(numer - scaled_cur) AS abs_gap
  FROM rop
),
have AS (
  SELECT *, quantity_on_hand + coalesce(quantity_ordered, 0) + coalesce(quantity_on_dock, 0) AS available,
         CASE WHEN maximum_quantity_on_hand > recommended_rop THEN maximum_quantity_on_hand
              ELSE recommended_rop END AS target
  FROM rp WHERE quantity_on_hand IS NOT NULL
),
buy AS (
  SELECT *, CASE WHEN minimum_quantity_order > target - available THEN minimum_quantity_order
                 ELSE target - available END AS quantity
  FROM have WHERE available < recommended_rop
)
SELECT item_id, CAST(available AS DECIMAL(38,4)) AS available_quantity, recommended_rop,
       CAST(target AS DECIMAL(38,4)) AS target_level, CAST(quantity AS DECIMAL(38,4)) AS order_quantity,
       CAST(CAST(quantity AS DECIMAL(19,4)) * nullif(average_cost, 0) AS DECIMAL(38,8)) AS order_value
FROM buy
