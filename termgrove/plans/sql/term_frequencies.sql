WITH @CORPUS@
SELECT term, doc_id, tf FROM postings
