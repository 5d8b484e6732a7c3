WITH @CORPUS@
SELECT term, sum(term_count)::BIGINT AS occurrences, count(*) AS doc_freq,
       log10(1 + (SELECT n_docs FROM ndocs)::DOUBLE / count(*)) AS idf
FROM counts GROUP BY term
