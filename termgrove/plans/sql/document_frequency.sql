WITH @CORPUS@
SELECT term, count(*) AS doc_freq FROM counts GROUP BY term
