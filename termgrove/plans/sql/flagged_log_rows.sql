WITH g AS (
  SELECT query_id, any_value(logged_at) AS logged_at, any_value(query) AS query, count(*) AS n FROM search_log GROUP BY query_id
)
SELECT query_id, logged_at, CASE WHEN query IS NULL THEN 'null_query' ELSE 'no_words' END AS reason FROM g
WHERE query IS NULL OR len(list_filter(string_split_regex(query, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) = 0
UNION ALL
SELECT query_id, logged_at, 'duplicate' AS reason FROM (SELECT query_id, logged_at, unnest(range(1, n)) FROM g)
