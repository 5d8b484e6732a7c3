WITH @CORPUS@,
feedv AS (SELECT DISTINCT file_id, path AS feed_path FROM corpus_files),
tagged AS (
  SELECT l.file_id, l.path, l.byte_offset, f.feed_path, (c.file_id IS NOT NULL) AS is_cur,
         regexp_extract(f.feed_path, '([^/]*)$', 1) AS name
  FROM corpus_lines l LEFT JOIN feedv f USING (file_id) LEFT JOIN cur c ON c.file_id = l.file_id
),
unused AS (
  SELECT file_id, path, byte_offset,
         CASE WHEN feed_path IS NULL THEN 'orphan'
              WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden'
              WHEN NOT regexp_matches(feed_path, '^/corpus/[^/]+/[^/]+$') THEN 'nested'
              WHEN NOT is_cur THEN 'superseded' END AS reason
  FROM tagged
),
dups AS (
  SELECT file_id, path, byte_offset, 'duplicate' AS reason FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, byte_offset) AS rn FROM tagged WHERE is_cur
  ) WHERE rn > 1
)
SELECT * FROM unused WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM dups
