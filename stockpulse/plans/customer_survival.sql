-- Share of customers not yet lapsed by days since their first invoice.
WITH spans AS (
  SELECT customer_id, min(create_date) AS first, max(create_date) AS last
  FROM invoice
  WHERE status IN (2, 5) AND is_credit = false AND customer_id IS NOT NULL AND create_date <= $AS_OF
  GROUP BY 1
),
days AS (
  SELECT CAST(year(first) AS INTEGER) AS start_year, CAST(datediff('day', first, last) AS INTEGER) AS days_active,
         last < $AS_OF - INTERVAL 60 DAY AS lapsed
  FROM spans
),
counts AS (
  SELECT start_year, days_active, count(*) FILTER (lapsed) AS lapsed_count,
         (SELECT count(*) FROM days x WHERE x.start_year = d.start_year AND x.days_active >= d.days_active) AS at_risk
  FROM days d GROUP BY 1, 2
)
SELECT start_year, days_active, at_risk, lapsed_count,
       (SELECT product(1 - x.lapsed_count / x.at_risk) FROM counts x
        WHERE x.start_year = c.start_year AND x.days_active <= c.days_active) AS survival_rate
FROM counts c
