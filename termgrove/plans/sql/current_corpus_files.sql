WITH @CORPUS@
SELECT c.path, c.doc_id, c.file_id, c.modified_at,
       (SELECT count(DISTINCT l.byte_offset) FROM corpus_lines l WHERE l.file_id = c.file_id) AS n_lines
FROM cur c
