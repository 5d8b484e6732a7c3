WITH @DOCUMENTS@,
sig AS (SELECT doc_id, list_sort(list(term || chr(1) || term_count::VARCHAR)) AS s FROM dcounts GROUP BY doc_id)
SELECT doc_id, group_id, group_size FROM (
  SELECT doc_id, min(doc_id) OVER (PARTITION BY s) AS group_id, count(*) OVER (PARTITION BY s) AS group_size FROM sig
) WHERE group_size > 1
