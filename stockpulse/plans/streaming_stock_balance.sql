-- Running net movement per item since the start of the data.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction)
SELECT item_id,
       CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,4)) AS net_quantity,
       CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS DECIMAL(38,4)) AS receipts,
       CAST(coalesce(sum(-quantity) FILTER (WHERE quantity < 0), 0) AS DECIMAL(38,4)) AS issues,
       max(transaction_date) AS last_movement_date, count(*) AS movement_count
FROM tx WHERE item_id IS NOT NULL
GROUP BY 1
