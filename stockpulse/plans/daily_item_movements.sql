-- Per item and day: inbound, outbound and net units, movements counted once.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction)
SELECT item_id, CAST(transaction_date AS DATE) AS day,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS DECIMAL(38,4)) AS inbound_units,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS DECIMAL(38,4)) AS outbound_units,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,4)) AS net_quantity,
       count(*) AS movement_count
FROM tx WHERE item_id IS NOT NULL
GROUP BY 1, 2
