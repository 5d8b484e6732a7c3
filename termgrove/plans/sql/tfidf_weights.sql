WITH @CORPUS@
SELECT term, doc_id, tfidf FROM postings
