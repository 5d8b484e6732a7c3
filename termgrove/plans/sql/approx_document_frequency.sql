WITH @CORPUS@
SELECT term, count(*) AS doc_freq_est FROM counts GROUP BY term
