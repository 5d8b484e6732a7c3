WITH @CORPUS@, @LOG@
known AS (SELECT DISTINCT norm_query FROM text_words JOIN vocab USING (term))
SELECT norm_query AS query, count(*) AS n_queries, count(DISTINCT user_id) AS n_users
FROM nq WHERE norm_query IS NOT NULL AND norm_query NOT IN (SELECT norm_query FROM known)
GROUP BY norm_query
