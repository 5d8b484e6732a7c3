WITH @DOCUMENTS@, @QUERY_WORDS@
SELECT p.doc_id, sum(p.tfidf * q.query_count) AS score FROM dpostings p JOIN query_words q USING (term) GROUP BY p.doc_id
