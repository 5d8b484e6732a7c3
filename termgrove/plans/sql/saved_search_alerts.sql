WITH @SAVED@
versions AS (
  SELECT DISTINCT file_id, path, arrived_at FROM corpus_files
  WHERE change_type <> 'delete' AND regexp_matches(path, '^/corpus/[^/]+/[^/_.][^/]*$')
),
version_pieces AS (
  SELECT file_id, unnest(string_split(coalesce(regexp_replace(line, '^' || chr(65279), ''), ''), chr(13))) AS piece
  FROM corpus_lines JOIN versions USING (file_id)
),
version_terms AS (SELECT DISTINCT file_id, unnest(regexp_extract_all(lower(piece), '@TOKEN@')) AS term FROM version_pieces)
SELECT s.query_id, v.file_id, v.path, v.arrived_at, count(*) AS n_words
FROM version_terms t JOIN saved_words s USING (term) JOIN versions v USING (file_id) GROUP BY ALL
