WITH @CORPUS@
piece_terms AS (SELECT row_number() OVER () AS piece_no, regexp_extract_all(lower(piece), '@TOKEN@') AS terms FROM pieces),
neighbours AS (SELECT terms[i] AS a, terms[i + 1] AS b FROM (SELECT terms, unnest(range(1, len(terms))) AS i FROM piece_terms)),
pairs AS (
  SELECT a, b, count(*) AS n FROM neighbours
  WHERE regexp_matches(a, '^[\p{L}\p{Nd}_]') AND regexp_matches(b, '^[\p{L}\p{Nd}_]') GROUP BY a, b
),
table_of AS (
  SELECT a, b, n::DOUBLE AS o, sum(n) OVER (PARTITION BY a)::DOUBLE AS r, sum(n) OVER (PARTITION BY b)::DOUBLE AS c, sum(n) OVER ()::DOUBLE AS m FROM pairs
),
cells AS (
  SELECT *, o * ln(o * m / (r * c)) AS o11,
         CASE WHEN r - o > 0 THEN (r - o) * ln((r - o) * m / (r * (m - c))) ELSE 0 END AS o12,
         CASE WHEN c - o > 0 THEN (c - o) * ln((c - o) * m / ((m - r) * c)) ELSE 0 END AS o21,
         CASE WHEN m - r - c + o > 0 THEN (m - r - c + o) * ln((m - r - c + o) * m / ((m - r) * (m - c))) ELSE 0 END AS o22
  FROM table_of WHERE o >= 5 AND o * m > r * c
)
SELECT a AS word_a, b AS word_b, o::BIGINT AS n_pair, r::BIGINT AS n_first, c::BIGINT AS n_second, 2 * (o11 + o12 + o21 + o22) AS g2
FROM cells WHERE 2 * (o11 + o12 + o21 + o22) >= 10.83
