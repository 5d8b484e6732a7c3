WITH @CORPUS@, @LOG@
per_hour AS (
  SELECT date_trunc('hour', issued_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, norm_query AS query, count(*) AS n_queries
  FROM nq WHERE norm_query IS NOT NULL GROUP BY ALL
)
SELECT hour_start, rank::INTEGER AS rank, query, n_queries FROM (
  SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY n_queries DESC, query) AS rank FROM per_hour
) WHERE rank <= 5
