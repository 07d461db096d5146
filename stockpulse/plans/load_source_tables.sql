-- Load statistics of the ten source tables.
SELECT 'item_class' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM item_class)) AS distinct_row_count,
       count(*) FILTER (WHERE class_id IS NULL) AS null_key_count,
       count(class_id) - count(DISTINCT class_id) AS duplicate_key_count
FROM item_class
UNION ALL
SELECT 'item' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM item)) AS distinct_row_count,
       count(*) FILTER (WHERE item_id IS NULL) AS null_key_count,
       count(item_id) - count(DISTINCT item_id) AS duplicate_key_count
FROM item
UNION ALL
SELECT 'item_inventory' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM item_inventory)) AS distinct_row_count,
       count(*) FILTER (WHERE inventory_id IS NULL) AS null_key_count,
       count(inventory_id) - count(DISTINCT inventory_id) AS duplicate_key_count
FROM item_inventory
UNION ALL
SELECT 'inventory_transaction' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_transaction)) AS distinct_row_count,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_key_count,
       count(transaction_id) - count(DISTINCT transaction_id) AS duplicate_key_count
FROM inventory_transaction
UNION ALL
SELECT 'work_order' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM work_order)) AS distinct_row_count,
       count(*) FILTER (WHERE work_order_id IS NULL) AS null_key_count,
       count(work_order_id) - count(DISTINCT work_order_id) AS duplicate_key_count
FROM work_order
UNION ALL
SELECT 'invoice' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice)) AS distinct_row_count,
       count(*) FILTER (WHERE invoice_id IS NULL) AS null_key_count,
       count(invoice_id) - count(DISTINCT invoice_id) AS duplicate_key_count
FROM invoice
UNION ALL
SELECT 'invoice_line' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_line)) AS distinct_row_count,
       count(*) FILTER (WHERE invoice_line_id IS NULL) AS null_key_count,
       count(invoice_line_id) - count(DISTINCT invoice_line_id) AS duplicate_key_count
FROM invoice_line
UNION ALL
SELECT 'sales_order' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order)) AS distinct_row_count,
       count(*) FILTER (WHERE sales_order_id IS NULL) AS null_key_count,
       count(sales_order_id) - count(DISTINCT sales_order_id) AS duplicate_key_count
FROM sales_order
UNION ALL
SELECT 'sales_order_line' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_order_line)) AS distinct_row_count,
       count(*) FILTER (WHERE sales_order_line_id IS NULL) AS null_key_count,
       count(sales_order_line_id) - count(DISTINCT sales_order_line_id) AS duplicate_key_count
FROM sales_order_line
UNION ALL
SELECT 'party' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM party)) AS distinct_row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_key_count,
       count(customer_id) - count(DISTINCT customer_id) AS duplicate_key_count
FROM party
