WITH @CORPUS@
SELECT doc_id, rank::INTEGER AS rank, term, tfidf FROM (
  SELECT doc_id, term, tfidf, row_number() OVER (PARTITION BY doc_id ORDER BY round(tfidf, 6) DESC, term) AS rank FROM postings
) WHERE rank <= 10
