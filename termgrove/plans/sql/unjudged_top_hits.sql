WITH @CORPUS@, @TOPICS@
judged AS (SELECT DISTINCT topic_id, doc_name AS doc_id FROM judgments),
pool AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.topic_id ORDER BY r.rnk) AS pool_rank
  FROM tranked r ANTI JOIN judged USING (topic_id, doc_id)
)
SELECT topic_id, pool_rank::INTEGER AS pool_rank, doc_id, rnk::INTEGER AS search_rank, score FROM pool WHERE pool_rank <= 20
