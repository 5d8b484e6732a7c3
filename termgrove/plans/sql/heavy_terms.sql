WITH @CORPUS@,
occ AS (SELECT term, count(*) AS o FROM tokens GROUP BY term)
SELECT term, o AS occurrences_est FROM occ WHERE o >= (SELECT sum(o) FROM occ) * 0.001
