-- Items with at least 1% of all outbound movements, with their share.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
o AS (SELECT item_id FROM tx WHERE quantity < 0 AND item_id IS NOT NULL),
c AS (SELECT item_id, count(*) AS n FROM o GROUP BY 1),
t AS (SELECT count(*) AS total FROM o)
SELECT item_id, n / total AS estimated_share FROM c, t WHERE n / total >= 0.01
