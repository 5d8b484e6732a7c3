WITH @CORPUS@,
@QUERY_WORDS@
SELECT p.doc_id, sum(p.@WEIGHT@ * q.query_count)::DOUBLE AS score FROM postings p JOIN query_words q USING (term) GROUP BY p.doc_id
