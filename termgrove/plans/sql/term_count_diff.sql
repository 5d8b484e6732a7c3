WITH snaps AS (SELECT 1 AS s, @T1@::TIMESTAMPTZ AS t UNION ALL SELECT 2, @T2@::TIMESTAMPTZ),
latest AS (
  SELECT * FROM (
    SELECT s.s, f.*, row_number() OVER (PARTITION BY s.s, f.path ORDER BY modified_at DESC, arrived_at DESC, file_id DESC) AS rn
    FROM corpus_files f JOIN snaps s ON f.arrived_at <= s.t
  ) WHERE rn = 1
),
cur AS (
  SELECT s, regexp_extract(path, '([^/]*)$', 1) AS doc_id, file_id FROM latest
  WHERE change_type <> 'delete' AND regexp_matches(path, '^/corpus/[^/]+/[^/_.][^/]*$')
),
ul AS (SELECT DISTINCT c.s, c.doc_id, l.file_id, l.byte_offset, l.line FROM corpus_lines l JOIN cur c USING (file_id)),
pieces AS (SELECT s, doc_id, unnest(string_split(coalesce(regexp_replace(line, '^' || chr(65279), ''), ''), chr(13))) AS piece FROM ul),
toks AS (SELECT s, doc_id, unnest(regexp_extract_all(lower(piece), '@TOKEN@')) AS term FROM pieces),
cnt AS (SELECT s, term, doc_id, count(*) AS c FROM toks GROUP BY ALL)
SELECT term, doc_id, o.c AS old_count, n.c AS new_count
FROM (SELECT term, doc_id, c FROM cnt WHERE s = 1) o FULL OUTER JOIN (SELECT term, doc_id, c FROM cnt WHERE s = 2) n USING (term, doc_id)
WHERE o.c IS DISTINCT FROM n.c
