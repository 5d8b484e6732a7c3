dlines AS (SELECT doc_id, unnest(regexp_split_to_array(coalesce(text, ''), '\r\n|\r|\n')) AS line FROM documents),
dtokens AS (
  SELECT doc_id, unnest(regexp_extract_all(lower(regexp_replace(line, '^' || chr(65279), '')), '@TOKEN@')) AS term FROM dlines
),
dcounts AS (SELECT term, doc_id, count(*) AS term_count FROM dtokens GROUP BY term, doc_id),
dpostings AS (
  SELECT term, doc_id, term_count, count(*) OVER (PARTITION BY term) AS doc_freq,
         (1 + log10(term_count)) * log10(1 + (SELECT count(DISTINCT doc_id) FROM documents)::DOUBLE / count(*) OVER (PARTITION BY term)) AS tfidf
  FROM dcounts
),
