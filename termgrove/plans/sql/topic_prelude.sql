topics AS (SELECT topic_id, any_value(topic) AS topic FROM judgments GROUP BY topic_id),
tw AS (
  SELECT topic_id, term, count(*) AS qc
  FROM (SELECT topic_id, unnest(list_filter(string_split_regex(lower(topic), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) AS term FROM topics)
  GROUP BY ALL
),
thits AS (SELECT tw.topic_id, p.doc_id, sum(p.tfidf * tw.qc) AS score FROM tw JOIN postings p USING (term) GROUP BY ALL),
tranked AS (SELECT *, row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 6) DESC, doc_id) AS rnk FROM thits),
grades AS (
  SELECT topic_id, doc_id, grade FROM (
    SELECT topic_id, doc_name AS doc_id, grade,
           row_number() OVER (PARTITION BY topic_id, doc_name ORDER BY judged_at DESC, grade DESC) AS rn
    FROM judgments
  ) WHERE rn = 1
),
