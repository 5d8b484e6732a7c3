WITH @CORPUS@, @LEGACY@
SELECT term, doc_id, tfidf AS weight, 'current' AS origin FROM postings
UNION ALL
SELECT term, doc_id, max(weight) AS weight, 'legacy' AS origin FROM legacy
WHERE valid AND doc_id NOT IN (SELECT doc_id FROM cur) GROUP BY term, doc_id
