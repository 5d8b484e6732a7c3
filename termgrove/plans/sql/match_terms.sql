WITH @CORPUS@,
@QUERY_WORDS@
SELECT p.term, p.doc_id, p.tfidf, q.query_count FROM postings p JOIN query_words q USING (term)
