WITH @CORPUS@, @TOPICS@
top AS (SELECT r.topic_id, count(*) FILTER (WHERE g.grade >= 1) AS n FROM tranked r LEFT JOIN grades g USING (topic_id, doc_id) WHERE rnk <= 10 GROUP BY 1)
SELECT t.topic_id, coalesce(n, 0) AS n_relevant_top, coalesce(n, 0) / 10.0 AS precision FROM topics t LEFT JOIN top USING (topic_id)
