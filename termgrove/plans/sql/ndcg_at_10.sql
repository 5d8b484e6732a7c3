WITH @CORPUS@, @TOPICS@
dcg AS (
  SELECT r.topic_id, sum((pow(2, coalesce(g.grade, 0)) - 1) / log2(rnk + 1)) AS dcg
  FROM tranked r LEFT JOIN grades g USING (topic_id, doc_id) WHERE rnk <= 10 GROUP BY 1
),
ideal AS (
  SELECT topic_id, sum((pow(2, grade) - 1) / log2(i + 1)) AS ideal_dcg
  FROM (SELECT topic_id, grade, row_number() OVER (PARTITION BY topic_id ORDER BY grade DESC) AS i FROM grades) WHERE i <= 10 GROUP BY 1
)
SELECT t.topic_id, coalesce(dcg, 0) AS dcg, coalesce(ideal_dcg, 0) AS ideal_dcg,
       CASE WHEN coalesce(ideal_dcg, 0) > 0 THEN coalesce(dcg, 0) / ideal_dcg ELSE 0 END AS ndcg
FROM topics t LEFT JOIN dcg USING (topic_id) LEFT JOIN ideal USING (topic_id)
