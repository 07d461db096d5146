-- Pairs of items found together on at least three revenue invoices.
WITH b AS (
  SELECT DISTINCT l.invoice_id, l.item_id
  FROM invoice_line l JOIN invoice h ON h.invoice_id = l.invoice_id
  WHERE h.status IN (2, 5) AND h.is_credit = false AND l.item_id IS NOT NULL
),
s AS (SELECT item_id, count(*) AS invoices FROM b GROUP BY item_id),
p AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS invoice_count
  FROM b x JOIN b y ON y.invoice_id = x.invoice_id AND x.item_id < y.item_id
  GROUP BY ALL HAVING count(*) >= 3
)
SELECT item_a, item_b, invoice_count, s.invoices AS invoices_a, z.invoices AS invoices_b,
       CAST(invoice_count AS DOUBLE) * (SELECT count(DISTINCT invoice_id) FROM b)
         / (CAST(s.invoices AS DOUBLE) * z.invoices) AS lift
FROM p JOIN s ON s.item_id = item_a JOIN s z ON z.item_id = item_b
