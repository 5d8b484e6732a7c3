WITH @CORPUS@
SELECT (SELECT n_docs FROM ndocs) AS n_docs,
       (SELECT count(*) FROM (SELECT DISTINCT doc_id FROM cur) WHERE doc_id NOT IN (SELECT doc_id FROM counts)) AS n_empty_docs,
       (SELECT count(DISTINCT term) FROM counts) AS n_terms,
       (SELECT count(*) FROM counts) AS n_postings,
       (SELECT coalesce(sum(term_count), 0)::BIGINT FROM counts) AS n_tokens,
       (SELECT coalesce(max(c), 0) FROM (SELECT count(*) AS c FROM counts GROUP BY term)) AS max_doc_freq
