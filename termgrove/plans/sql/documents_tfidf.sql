WITH @DOCUMENTS@
SELECT term, doc_id, term_count, doc_freq, tfidf FROM dpostings
