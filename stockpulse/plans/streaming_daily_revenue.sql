-- Revenue, invoices and distinct customers per day of invoice creation.
SELECT CAST(create_date AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(38,4)) AS revenue,
       count(*) AS invoice_count, count(DISTINCT customer_id) AS customer_count
FROM invoice
WHERE status IN (2, 5) AND is_credit = false AND create_date IS NOT NULL
GROUP BY 1
