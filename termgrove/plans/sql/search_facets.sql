WITH @CORPUS@, @SAVED@
file_pieces AS (
  SELECT path, unnest(string_split(coalesce(regexp_replace(line, '^' || chr(65279), ''), ''), chr(13))) AS piece FROM ulines
),
file_terms AS (SELECT DISTINCT path, unnest(regexp_extract_all(lower(piece), '@TOKEN@')) AS term FROM file_pieces),
matches AS (SELECT DISTINCT query_id, path FROM saved_words JOIN file_terms USING (term))
SELECT query_id, collection, date_trunc('month', modified_at)::DATE AS month, count(*) AS n_files
FROM matches JOIN cur USING (path)
GROUP BY query_id, CUBE (collection, date_trunc('month', modified_at)::DATE)
