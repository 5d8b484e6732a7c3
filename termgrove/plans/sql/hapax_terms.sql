WITH @CORPUS@
SELECT term, max(doc_id) AS doc_id FROM counts GROUP BY term HAVING sum(term_count) = 1
