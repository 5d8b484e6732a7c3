WITH @LOG@
reports AS (SELECT DISTINCT * FROM corpus_files),
known AS (
  SELECT q.query_id, r.path, r.file_id, r.change_type FROM uq q JOIN reports r ON r.arrived_at <= q.issued_at
  QUALIFY row_number() OVER (PARTITION BY q.query_id, r.path ORDER BY r.modified_at DESC, r.arrived_at DESC, r.file_id DESC) = 1
),
held AS (
  SELECT query_id, file_id, regexp_extract(path, '([^/]*)$', 1) AS doc_id FROM known
  WHERE change_type <> 'delete' AND regexp_matches(path, '^/corpus/[^/]+/[^/_.][^/]*$')
),
version_pieces AS (
  SELECT file_id, unnest(string_split(coalesce(regexp_replace(line, '^' || chr(65279), ''), ''), chr(13))) AS piece FROM corpus_lines
),
version_terms AS (SELECT DISTINCT file_id, unnest(regexp_extract_all(lower(piece), '@TOKEN@')) AS term FROM version_pieces),
asked AS (SELECT DISTINCT query_id, unnest(w) AS term FROM nq),
sizes AS (SELECT query_id, count(DISTINCT doc_id) AS n_docs FROM held GROUP BY query_id),
hits AS (
  SELECT query_id, count(DISTINCT doc_id) AS n_hits FROM asked JOIN version_terms USING (term) JOIN held USING (query_id, file_id) GROUP BY query_id
)
SELECT query_id, coalesce(n_docs, 0) AS n_docs, coalesce(n_hits, 0) AS n_hits
FROM uq LEFT JOIN sizes USING (query_id) LEFT JOIN hits USING (query_id)
