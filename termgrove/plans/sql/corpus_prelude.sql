latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, arrived_at DESC, file_id DESC) AS rn
    FROM corpus_files @FEED_FILTER@
  ) WHERE rn = 1
),
cur AS (
  SELECT path, regexp_extract(path, '([^/]*)$', 1) AS doc_id, regexp_extract(path, '^/corpus/([^/]+)/', 1) AS collection,
         file_id, modified_at
  FROM latest
  WHERE change_type <> 'delete' AND regexp_matches(path, '^/corpus/[^/]+/[^/_.][^/]*$')
),
ulines AS (
  SELECT DISTINCT c.doc_id, c.path, c.collection, l.file_id, l.byte_offset, l.line
  FROM corpus_lines l JOIN cur c USING (file_id)
),
pieces AS (
  SELECT doc_id, unnest(string_split(coalesce(regexp_replace(line, '^' || chr(65279), ''), ''), chr(13))) AS piece
  FROM ulines
),
tokens AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(piece), '@TOKEN@')) AS term FROM pieces
),
counts AS (
  SELECT term, doc_id, count(*) AS term_count FROM tokens GROUP BY term, doc_id
),
ndocs AS (
  SELECT count(DISTINCT doc_id) AS n_docs FROM cur
),
postings AS (
  SELECT term, doc_id, term_count, 1 + log10(term_count) AS tf,
         count(*) OVER (PARTITION BY term) AS doc_freq,
         log10(1 + (SELECT n_docs FROM ndocs)::DOUBLE / count(*) OVER (PARTITION BY term)) AS idf,
         (1 + log10(term_count)) * log10(1 + (SELECT n_docs FROM ndocs)::DOUBLE / count(*) OVER (PARTITION BY term)) AS tfidf
  FROM counts
),
