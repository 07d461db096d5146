-- Invoices that count as revenue: status 2 or 5 and not a credit.
SELECT invoice_id, customer_id, status, is_credit, create_date, total_amount
FROM invoice
WHERE status IN (2, 5) AND is_credit = false
