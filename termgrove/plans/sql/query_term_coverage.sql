WITH @CORPUS@, @LOG@
words AS (SELECT norm_query, unnest(string_split(norm_query, ' ')) AS term FROM texts)
SELECT w.norm_query AS query, count(*) AS n_words, count(v.term) AS n_known
FROM words w LEFT JOIN vocab v USING (term) GROUP BY w.norm_query
