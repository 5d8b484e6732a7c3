lsplit AS (
  SELECT source_file, byte_offset, line,
         regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 1) AS k,
         regexp_replace(regexp_extract(line, '(?s)^(.*)\t([^\t]*)$', 2), '\r$', '') AS rw
  FROM index_export
),
lparsed AS (
  SELECT *, regexp_extract(k, '(?s)^(.*)#####(.*)$', 1) AS t, regexp_extract(k, '(?s)^(.*)#####(.*)$', 2) AS d,
         TRY_CAST(rw AS DOUBLE) AS w
  FROM lsplit
),
legacy AS (
  SELECT source_file, byte_offset,
         CASE WHEN ok THEN t END AS term, CASE WHEN ok THEN d END AS doc_id, CASE WHEN ok THEN w END AS weight, ok AS valid
  FROM (
    SELECT *, coalesce(contains(line, chr(9))
                AND regexp_matches(rw, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
                AND isfinite(w) AND contains(k, '#####') AND t <> '' AND d <> '' AND NOT contains(d, chr(9)), false) AS ok
    FROM lparsed
  )
),
