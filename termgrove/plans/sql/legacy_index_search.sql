WITH @LEGACY@, @QUERY_WORDS@
SELECT l.doc_id, sum(l.weight * q.query_count) AS score FROM legacy l JOIN query_words q ON lower(l.term) = q.term
WHERE l.valid GROUP BY l.doc_id
