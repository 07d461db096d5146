-- Clean movement table: one row per transaction id.
SELECT DISTINCT ON (transaction_id) transaction_id, item_id, transaction_type, quantity,
       transaction_date, entered_at
FROM inventory_transaction
