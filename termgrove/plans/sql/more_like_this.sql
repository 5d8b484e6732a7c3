WITH @CORPUS@,
seed AS (SELECT doc_id FROM postings GROUP BY doc_id ORDER BY count(*), doc_id LIMIT 1),
kw AS (
  SELECT term FROM (
    SELECT term, row_number() OVER (ORDER BY round(tfidf, 6) DESC, term) AS rk FROM postings WHERE doc_id IN (SELECT doc_id FROM seed)
  ) WHERE rk <= 10
),
sc AS (
  SELECT p.doc_id, sum(p.tfidf) AS score FROM postings p JOIN kw USING (term)
  WHERE p.doc_id NOT IN (SELECT doc_id FROM seed) GROUP BY 1
)
SELECT rank::INTEGER AS rank, doc_id, score FROM (
  SELECT row_number() OVER (ORDER BY round(score, 6) DESC, doc_id) AS rank, doc_id, score FROM sc
) WHERE rank <= 20
