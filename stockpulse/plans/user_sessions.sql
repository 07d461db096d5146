-- Runs of each user's events with no more than 30 minutes between neighbours.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS starts
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts, event_id
                                           ROWS UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
       count(*) FILTER (event_type = 'error') AS error_count, sum(value) AS total_value
FROM numbered GROUP BY user_id, session
