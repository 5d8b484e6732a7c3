uq AS (
  SELECT query_id, any_value(issued_at) AS issued_at, any_value(user_id) AS user_id, any_value(query) AS query
  FROM search_log GROUP BY query_id
),
nq AS (
  SELECT *, CASE WHEN len(w) > 0 THEN array_to_string(w, ' ') END AS norm_query
  FROM (SELECT *, list_filter(string_split_regex(lower(coalesce(query, '')), '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS w FROM uq)
),
texts AS (SELECT DISTINCT norm_query FROM nq WHERE norm_query IS NOT NULL),
text_words AS (
  SELECT norm_query, term, count(*) AS qc
  FROM (SELECT norm_query, unnest(string_split(norm_query, ' ')) AS term FROM texts) GROUP BY ALL
),
vocab AS (SELECT DISTINCT term FROM counts),
