-- On hand at the report time: current stock less later movements.
WITH tx AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transaction),
later AS (
  SELECT item_id, sum(quantity) AS later_net FROM tx
  WHERE transaction_date > $AS_OF AND item_id IS NOT NULL GROUP BY item_id
)
SELECT i.item_id, v.quantity_on_hand,
       CAST(coalesce(l.later_net, 0) AS DECIMAL(38,4)) AS later_net,
       CAST(v.quantity_on_hand - coalesce(l.later_net, 0) AS DECIMAL(38,4)) AS on_hand_as_of
FROM item i
JOIN item_inventory v ON v.inventory_id = i.inventory_id
LEFT JOIN later l ON l.item_id = i.item_id
WHERE v.quantity_on_hand IS NOT NULL
