WITH @CORPUS@, @LOG@
asked AS (
  SELECT word, count(*) AS n_queries FROM (SELECT DISTINCT query_id, unnest(w) AS word FROM nq)
  WHERE word NOT IN (SELECT term FROM vocab) GROUP BY word
),
terms AS (SELECT term, count(*) AS doc_freq FROM counts WHERE regexp_matches(term, '^[\p{L}\p{Nd}_\p{Mn}]+$') GROUP BY term),
word_places AS (SELECT word, unnest(range(1, length(word) + 1)) AS i FROM asked),
term_places AS (SELECT term, unnest(range(1, length(term) + 1)) AS i FROM terms WHERE length(term) <= (SELECT max(length(word)) + 1 FROM asked)),
word_rest AS (SELECT word, i, substr(word, 1, i - 1) || substr(word, i + 1) AS rest FROM word_places),
term_rest AS (SELECT term, i, substr(term, 1, i - 1) || substr(term, i + 1) AS rest FROM term_places),
near AS (
  SELECT w.word, t.term FROM word_rest w JOIN term_rest t ON w.rest = t.rest AND w.i = t.i
  UNION SELECT w.word, t.term FROM word_rest w JOIN terms t ON w.rest = t.term
  UNION SELECT w.word, t.term FROM asked w JOIN term_rest t ON w.word = t.rest
),
best AS (
  SELECT word, term, doc_freq, row_number() OVER (PARTITION BY word ORDER BY doc_freq DESC, term) AS rk FROM near JOIN terms USING (term)
)
SELECT a.word, a.n_queries, b.term AS suggestion, b.doc_freq FROM asked a LEFT JOIN best b ON a.word = b.word AND b.rk = 1
