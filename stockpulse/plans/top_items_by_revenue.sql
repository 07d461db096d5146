-- The 100 items with the most line revenue on this year's revenue invoices.
WITH p AS (
  SELECT date_trunc('month', $AS_OF) AS mtd_start,
         date_trunc('month', $AS_OF) + INTERVAL 1 MONTH AS mtd_end,
         date_trunc('year', $AS_OF) AS y_start,
         date_trunc('year', $AS_OF) + INTERVAL 1 YEAR AS y_end,
         date_trunc('year', $AS_OF) - INTERVAL 1 YEAR AS ly_start,
         date_trunc('month', $AS_OF) - INTERVAL 1 YEAR + INTERVAL 1 MONTH AS sply_end
),
g AS (
  SELECT l.item_id, CAST(sum(l.extended_amount) AS DECIMAL(38,4)) AS revenue_ytd,
         CAST(sum(l.quantity) AS DECIMAL(38,4)) AS quantity_ytd, count(*) AS line_count
  FROM invoice_line l JOIN invoice h ON h.invoice_id = l.invoice_id, p
  WHERE h.status IN (2, 5) AND h.is_credit = false
    AND h.create_date >= y_start AND h.create_date < y_end AND l.item_id IS NOT NULL
  GROUP BY l.item_id
)
SELECT g.item_id, i.part_number, revenue_ytd, quantity_ytd, line_count
FROM g LEFT JOIN item i ON i.item_id = g.item_id
ORDER BY revenue_ytd DESC NULLS LAST, g.item_id
LIMIT 100
