SELECT to_timestamp(floor(epoch_us(issued_at) / 600000000) * 600) AS window_start,
       count(DISTINCT query_id) AS n_queries, count(DISTINCT user_id) AS n_users
FROM search_log GROUP BY 1
