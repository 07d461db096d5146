-- Movements recorded more than 72 hours late, or before they happen.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
d AS (
  SELECT transaction_id, item_id, transaction_date, entered_at,
         CAST(epoch_us(entered_at) - epoch_us(transaction_date) AS DOUBLE) / 3600000000.0 AS delay_hours
  FROM tx
)
SELECT transaction_id, item_id, transaction_date, entered_at, delay_hours,
       CASE WHEN delay_hours < 0 THEN 'ahead' ELSE 'late' END AS kind
FROM d
WHERE delay_hours > 72 OR delay_hours < 0
