WITH arr AS (
  SELECT file_id, min(arrived_at) AS a FROM corpus_files
  WHERE change_type <> 'delete' AND regexp_matches(path, '^/corpus/[^/]+/[^/_.][^/]*$') GROUP BY file_id
),
vl AS (SELECT DISTINCT l.file_id, l.byte_offset, l.line, a.a FROM corpus_lines l JOIN arr a USING (file_id)),
pieces AS (SELECT a, unnest(string_split(coalesce(regexp_replace(line, '^' || chr(65279), ''), ''), chr(13))) AS piece FROM vl),
toks AS (SELECT a, unnest(regexp_extract_all(lower(piece), '@TOKEN@')) AS term FROM pieces),
fd AS (SELECT term, (min(a) AT TIME ZONE 'UTC')::DATE AS day FROM toks GROUP BY term)
SELECT day, count(*) AS new_terms, sum(count(*)) OVER (ORDER BY day)::BIGINT AS total_terms FROM fd GROUP BY day
