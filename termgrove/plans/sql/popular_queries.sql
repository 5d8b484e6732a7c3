WITH @CORPUS@, @LOG@
stats AS (
  SELECT norm_query AS query, count(*) AS n_queries, count(DISTINCT user_id) AS n_users FROM nq WHERE norm_query IS NOT NULL GROUP BY 1
),
best AS (SELECT *, row_number() OVER (ORDER BY n_queries DESC, query) AS rank FROM stats QUALIFY rank <= 100),
hits AS (
  SELECT tw.norm_query AS query, count(DISTINCT p.doc_id) AS n_hits
  FROM text_words tw JOIN postings p USING (term) WHERE tw.norm_query IN (SELECT query FROM best) GROUP BY 1
)
SELECT best.rank::INTEGER AS rank, best.query, n_queries, n_users, coalesce(n_hits, 0) AS n_hits FROM best LEFT JOIN hits USING (query)
