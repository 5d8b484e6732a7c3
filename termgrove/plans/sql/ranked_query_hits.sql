WITH @CORPUS@, @LOG@
thits AS (SELECT tw.norm_query, p.doc_id, sum(p.tfidf * tw.qc) AS score FROM text_words tw JOIN postings p USING (term) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY norm_query ORDER BY round(score, 6) DESC, doc_id) AS rank FROM thits)
SELECT nq.query_id, ranked.rank::INTEGER AS rank, ranked.doc_id, ranked.score FROM nq JOIN ranked USING (norm_query) WHERE rank <= 10
