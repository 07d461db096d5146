-- Recorded lead time per item against the delays between orders and receipts.
WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM purchase_receipt),
d AS (
  SELECT i.item_id, coalesce(i.lead_time, 14) AS lead,
         date_diff('day', CAST(o.order_date AS DATE), CAST(r.received_at AS DATE)) AS delay
  FROM r JOIN purchase_order o ON o.purchase_order_id = r.purchase_order_id
  JOIN item i ON i.item_id = o.item_id
  WHERE r.quantity_received > 0 AND o.order_date IS NOT NULL
)
SELECT item_id, CAST(lead AS INTEGER) AS lead_time_days, count(*) FILTER (WHERE delay >= 0) AS delivery_count,
       avg(delay) FILTER (WHERE delay >= 0) AS mean_delay_days,
       quantile_cont(CAST(delay AS DOUBLE), 0.5) FILTER (WHERE delay >= 0) AS median_delay_days,
       count(*) FILTER (WHERE delay > lead AND delay >= 0) AS late_count,
       count(*) FILTER (WHERE delay < 0) AS misdated_count
FROM d GROUP BY item_id, lead
