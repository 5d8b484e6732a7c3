WITH @CORPUS@,
cpieces AS (
  SELECT collection, doc_id, unnest(string_split(coalesce(regexp_replace(line, '^' || chr(65279), ''), ''), chr(13))) AS piece FROM ulines
),
ctokens AS (SELECT collection, doc_id, unnest(regexp_extract_all(lower(piece), '@TOKEN@')) AS term FROM cpieces),
ccounts AS (SELECT collection, term, doc_id, count(*) AS term_count FROM ctokens GROUP BY ALL),
nc AS (SELECT collection, count(DISTINCT doc_id) AS n FROM cur GROUP BY collection)
SELECT c.collection, c.term, c.doc_id,
       (1 + log10(c.term_count)) * log10(1 + nc.n::DOUBLE / count(*) OVER (PARTITION BY c.collection, c.term)) AS tfidf
FROM ccounts c JOIN nc USING (collection)
