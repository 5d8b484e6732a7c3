WITH @CORPUS@, @TOPICS@
jg AS (SELECT g.*, g.grade >= 1 AS is_rel FROM grades g WHERE g.doc_id IN (SELECT doc_id FROM cur)),
ns AS (SELECT topic_id, is_rel, count(*) AS n FROM jg GROUP BY ALL),
fb AS (
  SELECT jg.topic_id, p.term, sum(CASE WHEN jg.is_rel THEN 0.75::DOUBLE ELSE -0.15::DOUBLE END / ns.n * p.tfidf) AS w
  FROM jg JOIN ns USING (topic_id, is_rel) JOIN postings p USING (doc_id) GROUP BY ALL
),
qv AS (
  SELECT topic_id, term, sum(w) AS w FROM (SELECT topic_id, term, qc::DOUBLE AS w FROM tw UNION ALL SELECT topic_id, term, w FROM fb)
  GROUP BY ALL HAVING sum(w) > 0
),
sc AS (
  SELECT qv.topic_id, p.doc_id, sum(qv.w * p.tfidf) AS score FROM qv JOIN postings p USING (term) GROUP BY ALL HAVING sum(qv.w * p.tfidf) > 0
)
SELECT topic_id, rank::INTEGER AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 6) DESC, doc_id) AS rank FROM sc
) WHERE rank <= 10
