WITH @CORPUS@
SELECT term, count(*) AS doc_freq, count(*)::DOUBLE / (SELECT n_docs FROM ndocs) AS share
FROM counts GROUP BY term HAVING 2 * count(*) >= (SELECT n_docs FROM ndocs)
