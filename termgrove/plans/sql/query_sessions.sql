WITH named AS (
  SELECT query_id, any_value(user_id) AS user_id, any_value(issued_at) AS issued_at FROM search_log
  WHERE user_id IS NOT NULL GROUP BY query_id
),
gaps AS (
  SELECT *, CASE WHEN issued_at - lag(issued_at) OVER w > INTERVAL '30 minutes' OR lag(issued_at) OVER w IS NULL
                 THEN 1 ELSE 0 END AS brk
  FROM named WINDOW w AS (PARTITION BY user_id ORDER BY issued_at, query_id)
),
sess AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY issued_at, query_id ROWS UNBOUNDED PRECEDING) AS sid FROM gaps)
SELECT user_id, min(issued_at) AS session_start, max(issued_at) AS session_end, count(*) AS n_queries FROM sess GROUP BY user_id, sid
