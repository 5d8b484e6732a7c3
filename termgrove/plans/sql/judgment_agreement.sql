SELECT topic_id, count(*) AS n_pairs, count(*) FILTER (WHERE lo = hi) AS n_agree,
       count(*) FILTER (WHERE (lo >= 1) = (hi >= 1)) AS n_agree_binary
FROM (SELECT topic_id, doc_name, min(grade) AS lo, max(grade) AS hi FROM judgments GROUP BY ALL HAVING count(*) > 1)
GROUP BY topic_id
