-- Posted credit invoices per customer and year.
SELECT customer_id, CAST(year(create_date) AS INTEGER) AS year, count(*) AS credit_count,
       CAST(sum(total_amount) AS DECIMAL(38,4)) AS credit_total
FROM invoice
WHERE status IN (2, 5) AND is_credit = true AND customer_id IS NOT NULL AND create_date IS NOT NULL
GROUP BY 1, 2
