sq AS (
  SELECT query_id, list_filter(string_split_regex(lower(coalesce(query, '')), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w
  FROM search_queries
),
saved_words AS (SELECT query_id, term, count(*) AS qc FROM (SELECT query_id, unnest(w) AS term FROM sq) GROUP BY ALL),
