-- Header total of every invoice against the sum of its lines.
WITH l AS (
  SELECT invoice_id, count(*) AS n, sum(extended_amount) AS s FROM invoice_line GROUP BY invoice_id
)
SELECT h.invoice_id, h.total_amount, coalesce(l.n, 0) AS line_count,
       CAST(l.s AS DECIMAL(38,4)) AS line_total,
       CAST(h.total_amount - l.s AS DECIMAL(38,4)) AS difference
FROM invoice h LEFT JOIN l ON l.invoice_id = h.invoice_id
