WITH @CORPUS@, @SAVED@ @LEGACY@
r1 AS (SELECT s.query_id, p.doc_id, sum(p.tfidf * s.qc) AS score FROM saved_words s JOIN postings p USING (term) GROUP BY ALL),
best AS (SELECT query_id, doc_id FROM r1 QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id) <= 10),
heavy AS (SELECT doc_id, term FROM postings QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 6) DESC, term) <= 5),
wider AS (
  SELECT query_id, term, qc FROM saved_words
  UNION ALL
  SELECT DISTINCT query_id, term, 1 FROM best JOIN heavy USING (doc_id) ANTI JOIN saved_words USING (query_id, term)
),
r2 AS (SELECT s.query_id, p.doc_id, sum(p.tfidf * s.qc) AS score FROM wider s JOIN postings p USING (term) GROUP BY ALL)
SELECT 'search' AS job, query_id, doc_id, score FROM r1
UNION ALL
SELECT 'feedback', query_id, doc_id, score FROM r2 QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, doc_id) <= 20
UNION ALL
SELECT 'legacy', s.query_id, l.doc_id, sum(l.weight * s.qc) FROM legacy l JOIN saved_words s ON lower(l.term) = s.term WHERE l.valid GROUP BY ALL
