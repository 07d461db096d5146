-- Recorded last-transaction date against the latest movement found.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
seen AS (
  SELECT item_id, max(transaction_date) AS observed_last, count(*) AS n
  FROM tx WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT i.item_id, v.last_transaction_date AS recorded_last, s.observed_last,
       coalesce(s.n, 0) AS movement_count,
       CASE WHEN s.observed_last IS NULL THEN 'no_movements'
            WHEN v.last_transaction_date IS NULL THEN 'never_recorded'
            WHEN v.last_transaction_date = s.observed_last THEN 'match'
            WHEN v.last_transaction_date > s.observed_last THEN 'recorded_later'
            ELSE 'recorded_earlier' END AS status
FROM item i
JOIN item_inventory v ON v.inventory_id = i.inventory_id
LEFT JOIN seen s ON s.item_id = i.item_id
