query_words AS (
  SELECT w AS term, count(*) AS query_count
  FROM (SELECT unnest(string_split_regex(lower(@QUERY@), '[ \t\n\x0B\f\r]+')) AS w)
  WHERE w <> ''
  GROUP BY w
)
