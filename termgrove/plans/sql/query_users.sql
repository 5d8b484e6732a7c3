WITH @CORPUS@, @LOG@
SELECT norm_query AS query, count(DISTINCT user_id) AS users_est FROM nq WHERE norm_query IS NOT NULL GROUP BY norm_query
