-- First and last revenue invoice per customer, and days since the last.
SELECT customer_id, min(create_date) AS first_invoice_date, max(create_date) AS last_invoice_date,
       CAST(date_diff('day', CAST(max(create_date) AS DATE), CAST($AS_OF AS DATE)) AS INTEGER) AS days_since_last_order,
       count(*) AS invoice_count
FROM invoice
WHERE status IN (2, 5) AND is_credit = false AND customer_id IS NOT NULL
GROUP BY customer_id
