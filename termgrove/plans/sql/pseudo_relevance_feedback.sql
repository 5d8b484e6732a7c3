WITH @CORPUS@, @QUERY_WORDS@,
r1 AS (SELECT p.doc_id, sum(p.tfidf * q.query_count) AS score FROM postings p JOIN query_words q USING (term) GROUP BY 1),
top1 AS (SELECT doc_id FROM r1 ORDER BY round(score, 6) DESC, doc_id LIMIT 10),
kw AS (
  SELECT term FROM (
    SELECT p.term, row_number() OVER (PARTITION BY p.doc_id ORDER BY round(p.tfidf, 6) DESC, p.term) AS rk
    FROM postings p JOIN top1 USING (doc_id)
  ) WHERE rk <= 5
),
q2 AS (
  SELECT term, query_count FROM query_words
  UNION ALL
  SELECT DISTINCT term, 1 FROM kw WHERE term NOT IN (SELECT term FROM query_words)
),
r2 AS (SELECT p.doc_id, sum(p.tfidf * q.query_count) AS score FROM postings p JOIN q2 q USING (term) GROUP BY 1)
SELECT rank::INTEGER AS rank, doc_id, score FROM (
  SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank, doc_id, score FROM r2
) WHERE rank <= 20
