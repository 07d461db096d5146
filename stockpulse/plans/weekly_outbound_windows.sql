-- Outbound units per item in Monday-started calendar weeks.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction)
SELECT item_id, date_trunc('week', transaction_date) AS window_start,
       CAST(sum(-quantity) AS DECIMAL(38,4)) AS outbound_units, count(*) AS movement_count
FROM tx WHERE item_id IS NOT NULL AND quantity < 0
GROUP BY 1, 2
