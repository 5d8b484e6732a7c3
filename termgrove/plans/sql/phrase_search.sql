WITH @CORPUS@, @LOG@
file_lines AS (
  SELECT doc_id, path, byte_offset, list_transform(
    string_split(coalesce(regexp_replace(line, '^' || chr(65279), ''), ''), chr(13)), lambda p: regexp_extract_all(lower(p), '@TOKEN@')) AS piece_terms
  FROM ulines
),
file_terms AS (SELECT doc_id, path, flatten(list(flatten(piece_terms) ORDER BY byte_offset)) AS terms FROM file_lines GROUP BY doc_id, path),
places AS (SELECT doc_id, path, terms[place] AS term, place FROM (SELECT doc_id, path, terms, unnest(range(1, len(terms) + 1)) AS place FROM file_terms)),
phrases AS (SELECT norm_query, string_split(norm_query, ' ') AS words FROM texts)
SELECT norm_query AS query, p.doc_id, count(*) AS occurrences
FROM phrases JOIN places p ON words[1] = p.term JOIN file_terms f ON f.path = p.path
WHERE f.terms[place : place + len(words) - 1] = words
GROUP BY ALL
