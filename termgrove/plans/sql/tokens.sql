WITH @CORPUS@
SELECT doc_id, term FROM tokens
