WITH @CORPUS@
SELECT d.doc_id, coalesce(t.text, '') AS text, d.n_files, coalesce(t.n_lines, 0) AS n_lines
FROM (SELECT doc_id, count(*) AS n_files FROM cur GROUP BY doc_id) d
LEFT JOIN (
  SELECT doc_id, string_agg(coalesce(line, ''), chr(10) ORDER BY path, byte_offset) AS text, count(*) AS n_lines
  FROM ulines GROUP BY doc_id
) t USING (doc_id)
