WITH @CORPUS@, @LOG@
thits AS (SELECT tw.norm_query, p.doc_id, sum(p.tfidf * tw.qc) AS score FROM text_words tw JOIN postings p USING (term) GROUP BY ALL)
SELECT nq.query_id, thits.doc_id, thits.score FROM nq JOIN thits USING (norm_query)
