WITH @CORPUS@
SELECT term, doc_id, term_count, tf, doc_freq, idf, tfidf FROM postings
