WITH @CORPUS@
SELECT d.doc_id, coalesce(l.n_lines, 0) AS n_lines, coalesce(t.n_tokens, 0) AS n_tokens, coalesce(t.n_terms, 0) AS n_terms
FROM (SELECT DISTINCT doc_id FROM cur) d
LEFT JOIN (SELECT doc_id, count(*) AS n_lines FROM ulines GROUP BY doc_id) l USING (doc_id)
LEFT JOIN (SELECT doc_id, sum(term_count)::BIGINT AS n_tokens, count(*) AS n_terms FROM counts GROUP BY doc_id) t USING (doc_id)
