WITH @CORPUS@
SELECT n_docs FROM ndocs
