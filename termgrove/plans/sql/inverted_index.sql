WITH @CORPUS@
SELECT term, list_sort(list({'doc_id': doc_id, 'tf': tf})) AS postings FROM postings GROUP BY term
