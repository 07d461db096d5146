-- Invoice lines with their header, item and product class.
SELECT l.invoice_line_id, l.invoice_id, h.customer_id, h.status, h.is_credit, h.create_date,
       l.item_id, i.class_id, c.class_code, l.extended_amount
FROM invoice_line l
JOIN invoice h ON h.invoice_id = l.invoice_id
JOIN item i ON i.item_id = l.item_id
JOIN item_class c ON c.class_id = i.class_id
