WITH @CORPUS@, @TOPICS@
rel AS (SELECT topic_id, doc_id FROM grades WHERE grade >= 1),
nrel AS (SELECT topic_id, count(*) AS n FROM rel GROUP BY 1),
relhits AS (SELECT r.topic_id, r.rnk, row_number() OVER (PARTITION BY r.topic_id ORDER BY r.rnk) AS k FROM tranked r JOIN rel USING (topic_id, doc_id)),
apsum AS (SELECT topic_id, sum(k::DOUBLE / rnk) AS s FROM relhits GROUP BY 1),
per AS (
  SELECT t.topic_id, coalesce(n, 0) AS n_relevant, CASE WHEN n > 0 THEN coalesce(s, 0) / n ELSE 0 END AS ap
  FROM topics t LEFT JOIN nrel USING (topic_id) LEFT JOIN apsum USING (topic_id)
)
SELECT topic_id, n_relevant, ap FROM per
UNION ALL
SELECT NULL, sum(n_relevant)::BIGINT, avg(ap) FROM per
