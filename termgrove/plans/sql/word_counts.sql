WITH @CORPUS@
SELECT term, doc_id, term_count FROM counts
