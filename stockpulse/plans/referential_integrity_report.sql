-- NULL and dangling references for every link between the tables.
SELECT 'item' AS child_table, 'inventory_id' AS child_column, 'item_inventory' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.inventory_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.inventory_id IS NOT NULL AND c.inventory_id NOT IN (SELECT inventory_id FROM item_inventory WHERE inventory_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.inventory_id) FILTER (WHERE c.inventory_id IS NOT NULL AND c.inventory_id NOT IN (SELECT inventory_id FROM item_inventory WHERE inventory_id IS NOT NULL)) AS missing_distinct
FROM item c
UNION ALL
SELECT 'item' AS child_table, 'class_id' AS child_column, 'item_class' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.class_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.class_id IS NOT NULL AND c.class_id NOT IN (SELECT class_id FROM item_class WHERE class_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.class_id) FILTER (WHERE c.class_id IS NOT NULL AND c.class_id NOT IN (SELECT class_id FROM item_class WHERE class_id IS NOT NULL)) AS missing_distinct
FROM item c
UNION ALL
SELECT 'inventory_transaction' AS child_table, 'item_id' AS child_column, 'item' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.item_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.item_id) FILTER (WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)) AS missing_distinct
FROM inventory_transaction c
UNION ALL
SELECT 'work_order' AS child_table, 'item_id' AS child_column, 'item' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.item_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.item_id) FILTER (WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)) AS missing_distinct
FROM work_order c
UNION ALL
SELECT 'invoice' AS child_table, 'customer_id' AS child_column, 'party' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.customer_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM party WHERE customer_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM party WHERE customer_id IS NOT NULL)) AS missing_distinct
FROM invoice c
UNION ALL
SELECT 'invoice_line' AS child_table, 'invoice_id' AS child_column, 'invoice' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.invoice_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.invoice_id IS NOT NULL AND c.invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.invoice_id) FILTER (WHERE c.invoice_id IS NOT NULL AND c.invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL)) AS missing_distinct
FROM invoice_line c
UNION ALL
SELECT 'invoice_line' AS child_table, 'item_id' AS child_column, 'item' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.item_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.item_id) FILTER (WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)) AS missing_distinct
FROM invoice_line c
UNION ALL
SELECT 'sales_order' AS child_table, 'customer_id' AS child_column, 'party' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.customer_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM party WHERE customer_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.customer_id) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM party WHERE customer_id IS NOT NULL)) AS missing_distinct
FROM sales_order c
UNION ALL
SELECT 'sales_order_line' AS child_table, 'sales_order_id' AS child_column, 'sales_order' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.sales_order_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.sales_order_id IS NOT NULL AND c.sales_order_id NOT IN (SELECT sales_order_id FROM sales_order WHERE sales_order_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.sales_order_id) FILTER (WHERE c.sales_order_id IS NOT NULL AND c.sales_order_id NOT IN (SELECT sales_order_id FROM sales_order WHERE sales_order_id IS NOT NULL)) AS missing_distinct
FROM sales_order_line c
UNION ALL
SELECT 'sales_order_line' AS child_table, 'item_id' AS child_column, 'item' AS parent_table,
       count(*) AS child_rows, count(*) FILTER (WHERE c.item_id IS NULL) AS null_count,
       count(*) FILTER (WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)) AS missing_count,
       count(DISTINCT c.item_id) FILTER (WHERE c.item_id IS NOT NULL AND c.item_id NOT IN (SELECT item_id FROM item WHERE item_id IS NOT NULL)) AS missing_distinct
FROM sales_order_line c
