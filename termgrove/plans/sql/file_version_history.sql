WITH @CORPUS@,
hist AS (
  SELECT path,
         count(DISTINCT CASE WHEN change_type <> 'delete' THEN file_id END) AS n_versions,
         count(DISTINCT CASE WHEN change_type = 'delete' THEN file_id END) AS n_deletes,
         min(modified_at) AS first_change, max(modified_at) AS last_change,
         max(floor((epoch_us(arrived_at) - epoch_us(modified_at)) / 1000000))::BIGINT AS max_lag_seconds
  FROM corpus_files GROUP BY path
)
SELECT h.*, (c.path IS NOT NULL) AS live FROM hist h LEFT JOIN (SELECT path FROM latest WHERE change_type <> 'delete') c USING (path)
